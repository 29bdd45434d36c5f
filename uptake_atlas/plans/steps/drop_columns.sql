SELECT * EXCLUDE (geometry) FROM boundary_features
