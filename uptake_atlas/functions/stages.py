"""Adoption stage numbers, outcomes and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECISION_STAGE = 3
ADOPTION_STAGE = 5
LAST_STAGE = 7

# Substrings of the Interest column that indicate the outcome of a decision.
YES_MARKER = " Yes - "
NO_MARKER = "Decision No"

# Axis labels for the organisation dashboard, keyed by stage number.
STAGE_LABELS = {
    0: "0 - No Information",
    1: "1 - Knowledge",
    2: "2 - Interest",
    3: "3 - Decision",
    4: "4 - Implementation",
    5: "5 - Adoption",
    6: "6 - Spread",
    7: "7 - Sustained",
}

# Legend labels for the project dashboard, keyed by view stage.
VIEW_STAGE_LABELS = {
    0: "0 - No Information",
    1: "1 - Knowledge",
    2: "2 - Interest",
    3: "3 - Decision: No",
    4: "3.1 - Decision:Yes",
    5: "4 - Implementation",
    6: "5 - Adoption",
    7: "6 - Spread",
}


def extract_stage_digits(stage: Column | str) -> Column:
    """Extract the first sequence of digits from a stage string, or null if there is none."""
    return F.regexp_substr(stage, F.lit("[0-9]+"))


def stage_number(stage: Column | str) -> Column:
    """Parse the stage number, e.g. 3 from ``3.1 - Decision``; 0 if it is missing or overflows an int."""
    return F.coalesce(extract_stage_digits(stage).try_cast("int"), F.lit(0))


def view_stage(
    stage_num: Column, interest: Column, yes_marker: str = YES_MARKER
) -> Column:
    """Map a stage number to the project dashboard's scale, where a "yes" decision is a separate stage."""
    is_approved = (stage_num == DECISION_STAGE) & interest.contains(yes_marker)
    return F.when(
        (stage_num > DECISION_STAGE) | is_approved, F.try_add(stage_num, F.lit(1))
    ).otherwise(stage_num)


def project_ended(
    stage_num: Column, interest: Column, no_marker: str = NO_MARKER
) -> Column:
    """Return ``Yes`` if the organisation decided against the project, otherwise ``No``."""
    return F.when(
        (stage_num == DECISION_STAGE) & interest.contains(no_marker), "Yes"
    ).otherwise("No")


def status_colour(ended: Column, ended_colour: str, running_colour: str) -> Column:
    """Return a project's bar colour based on its :func:`project_ended` value."""
    return F.when(ended == "Yes", ended_colour).otherwise(running_colour)


def is_adopted(stage_num: Column) -> Column:
    """Check whether a stage number indicates that the project has been adopted."""
    return stage_num.between(ADOPTION_STAGE, LAST_STAGE)
