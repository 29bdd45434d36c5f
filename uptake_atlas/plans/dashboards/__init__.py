"""Tables for the organisation, project and overall dashboards."""
