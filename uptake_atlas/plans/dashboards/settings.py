"""Configuration options for the dashboards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from uptake_atlas.functions.text import TOOLTIP_WIDTH
from uptake_atlas.operators.matching import MatchMode
from uptake_atlas.plans.areas.profiles import (
    EXCLUDED_AUTHORITIES,
    EXCLUDED_CODE_PREFIXES,
)

# Maps health region names in the boundary file to the names used in the exports.
REGION_ALIASES = {
    "Cambridgeshire and Peterborough": "ICS: Cambridge and Peterborough",
    "Norfolk and Waveney Health and Care Partnership": "ICS: Norfolk and Waveney",
    "Suffolk and North East Essex": "ICS: Suffolk and North East Essex",
    "Bedfordshire, Luton and Milton Keynes": "ICS: BLMK",
    "Hertfordshire and West Essex": "ICS: Herts and West Essex",
}


@dataclass(frozen=True)
class DashboardSettings:
    """Matching rules, scope and styling of the dashboards.

    The default matching is permissive, so that a trust also shows its branches and a project its
    variants. Set all three match modes to ``exact`` to restrict each selection to its own rows.
    """

    organisation_match: MatchMode = MatchMode.REGEX
    project_match: MatchMode = MatchMode.CONTAINS
    portfolio_match: MatchMode = MatchMode.PREFIX
    unify_names_first: bool = False
    region_aliases: Mapping[str, str] = field(default_factory=REGION_ALIASES.copy)
    excluded_code_prefixes: Sequence[str] = EXCLUDED_CODE_PREFIXES
    excluded_authorities: Sequence[str] = EXCLUDED_AUTHORITIES
    ended_colour: str = "teal"
    running_colour: str = "blue"
    tooltip_width: int = TOOLTIP_WIDTH
    keep_line_tails: bool = False

    def __post_init__(self) -> None:
        for rule in (self.organisation_match, self.project_match, self.portfolio_match):
            if rule not in tuple(MatchMode):
                raise ValueError(
                    f"Unknown matching rule {rule!r}; choose from {', '.join(MatchMode)}"
                )


DEFAULT_DASHBOARD_SETTINGS = DashboardSettings()
