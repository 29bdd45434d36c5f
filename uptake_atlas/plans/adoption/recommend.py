"""Project recommendations based on the engagements of similar organisations.

Organisations are grouped into cohorts by label propagation over their shared projects. A project's
score is its uptake rate within the cohort, smoothed towards its global uptake rate. There is no pairwise
comparison of organisations or projects, so the cost is linear in the number of engagements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uptake_atlas.operators.joins import skew_join
from uptake_atlas.operators.ordering import with_position
from uptake_atlas.plans.report.engagements import read_memberships
from uptake_atlas.registry import job
from uptake_atlas.workspace import materialise

NUM_SUGGESTIONS = 5
MIN_PROJECTS_FOR_HOLDOUT = 5

# Projects used by more than this share of organisations are too common to be informative cohort seeds.
_SEED_SHARE = 0.02
_REFINEMENT_ITERATIONS = 1
# Smoothing strength: the global uptake rate has the weight of this many cohort members.
_PRIOR_MEMBERS = 30
_GLOBAL_COHORT = 0
# This many top-ranked entries fit in a single row, and are enough for all but the largest organisations.
_LEADING_PLACES = 128


def suggest_projects(
    memberships: DataFrame, suggestions: int = NUM_SUGGESTIONS
) -> DataFrame:
    """Return ``(name, position, project_name, score)`` for the top projects each organisation does not already have.

    ``memberships`` must contain distinct ``(name, project_name)`` rows and is read several times.
    """
    row_id = F.monotonically_increasing_id()
    organisations = materialise(
        memberships.groupBy("name")
        .agg(F.count("*").alias("projects"))
        .withColumn("member", row_id)
    )
    organisation_count = max(organisations.count(), 1)
    uptake_rate = (F.count("*") / organisation_count).alias("take_up")
    projects = materialise(
        memberships.groupBy("project_name")
        .agg(uptake_rate)
        .withColumn("project", row_id)
    )
    # Use numeric surrogate keys instead of names in the large shuffles below.
    with_ids = memberships.join(projects, "project_name").join(organisations, "name")
    links = materialise(with_ids.select("member", "project", "projects"))
    cohorts = materialise(
        _seed_cohorts(links, projects, max(_SEED_SHARE, 2 / organisation_count))
    )
    for _ in range(_REFINEMENT_ITERATIONS):
        cohorts = materialise(_refine_cohorts(links, projects, cohorts))

    global_cohort = projects.withColumns(
        {"cohort": F.lit(_GLOBAL_COHORT), "members_with": F.lit(0)}
    )
    weighted = (
        _cohort_project_counts(links, cohorts)
        .join(projects, "project")
        .unionByName(global_cohort)
    )
    weight = (F.col("members_with") + _PRIOR_MEMBERS * F.col("take_up")).alias("weight")
    weighted = weighted.select("cohort", "project", "project_name", weight)
    rankings = materialise(
        with_position(weighted, [F.desc("weight"), "project_name"], ["cohort"])
    )

    # Entries ranked beyond an organisation's project count plus the number of suggestions cannot affect its result.
    depth = F.col("projects") + suggestions
    members = organisations.join(
        skew_join(cohorts, _cohort_sizes(cohorts), "cohort"), "member", "left"
    )
    scale = F.coalesce("members", F.lit(0)) + _PRIOR_MEMBERS
    members = materialise(members.withColumns({"places": depth, "scale": scale}))
    is_small = depth <= _LEADING_PLACES
    ranked_small = _rank_candidates_in_row(
        members.filter(is_small), links.filter(is_small), rankings
    )
    ranked_large = _rank_candidates_exploded(
        members.filter(~is_small), links.filter(~is_small), rankings
    )
    return ranked_small.unionByName(ranked_large).filter(
        F.col("position") <= suggestions
    )


@job
def recommend_projects(
    spark: SparkSession, data_dir: str, suggestions: int = NUM_SUGGESTIONS
) -> DataFrame:
    """Recommend new projects to every organisation, with leave-one-out evaluation.

    Each organisation with five or more projects has one held out, chosen deterministically by checksum.
    ``is_hidden`` flags recommendations that match the held-out project.
    """
    memberships = materialise(read_memberships(spark, data_dir))
    checksum = F.crc32(F.concat_ws("|", "name", "project_name").cast("binary"))
    holdout_project = F.min(F.struct(checksum, "project_name")).project_name
    holdout = materialise(
        memberships.groupBy("name")
        .agg(F.count("*").alias("projects"), holdout_project.alias("hidden"))
        .filter(F.col("projects") >= MIN_PROJECTS_FOR_HOLDOUT)
        .drop("projects")
    )
    # Joining on name alone keeps each organisation's rows together, so they compress much better.
    is_holdout = F.col("project_name").eqNullSafe(F.col("hidden"))
    training = materialise(
        memberships.join(holdout, "name", "left").filter(~is_holdout).drop("hidden")
    )
    recommendations = suggest_projects(training, suggestions)
    return recommendations.join(holdout, "name", "left").select(
        *recommendations.columns, is_holdout.alias("is_hidden")
    )


def _rank_candidates_in_row(
    members: DataFrame, links: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Rank each small organisation's candidates in an array column to avoid shuffling them."""
    top_ranked = rankings.filter(F.col("position") < _LEADING_PLACES)
    top_projects = F.sort_array(
        F.collect_list(F.struct("position", "project", "project_name", "weight"))
    ).alias("leaders")
    joined = members.join(
        links.groupBy("member").agg(F.collect_list("project").alias("own")), "member"
    )
    joined = skew_join(
        joined, top_ranked.groupBy("cohort").agg(top_projects), "cohort", "left"
    )
    joined = joined.withColumn(
        "overall",
        top_ranked.filter(F.col("cohort") == _GLOBAL_COHORT).agg(top_projects).scalar(),
    )

    def to_sort_entry(item: Column) -> Column:
        return F.struct(
            (-item.weight / F.col("scale")).alias("cost"),
            item.project_name.alias("project_name"),
        )

    shortlist = F.concat(
        *(
            F.slice(F.coalesce(name, F.array()), 1, F.col("places"))
            for name in ("leaders", "overall")
        )
    )
    candidates = F.filter(
        shortlist, lambda item: ~F.array_contains("own", item.project)
    )
    entries = F.explode(
        F.array(F.sort_array(F.transform(candidates, to_sort_entry)))
    ).alias("entries")
    ranked = joined.select("name", entries).selectExpr(
        "name", "entries.cost AS costs", "entries.project_name AS names"
    )
    # Deduplicate projects that appear in both rankings, keeping the first occurrence, which has the higher score.
    return ranked.selectExpr(
        "*", "posexplode(array_distinct(names)) AS (place, project_name)"
    ).selectExpr(
        "name",
        "place + 1 AS position",
        "project_name",
        "-element_at(costs, int(array_position(names, project_name))) AS score",
    )


def _rank_candidates_exploded(
    members: DataFrame, links: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Compute the same ranking with one row per position, which scales to any number of projects."""
    exploded = members.withColumn(
        "cohort", F.explode(F.array("cohort", F.lit(_GLOBAL_COHORT)))
    )
    exploded = exploded.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.col("places") - 1))
    )
    candidates = exploded.join(rankings, ["cohort", "position"]).join(
        links, ["member", "project"], "left_anti"
    )
    scored = candidates.groupBy("name", "project_name").agg(
        F.max(F.col("weight") / F.col("scale")).alias("score")
    )
    position = F.row_number().over(
        Window.partitionBy("name").orderBy(F.desc("score"), "project_name")
    )
    return scored.select("name", position.alias("position"), "project_name", "score")


def _seed_cohorts(
    links: DataFrame, projects: DataFrame, max_uptake: float
) -> DataFrame:
    """Initialise each organisation's cohort from its most popular project with uptake at most ``max_uptake``."""
    seed_cohort = F.max(
        F.struct("take_up", F.xxhash64("project_name").alias("cohort"))
    ).cohort
    eligible_links = links.join(
        projects.filter(F.col("take_up") <= max_uptake), "project"
    )
    return eligible_links.groupBy("member").agg(seed_cohort.alias("cohort"))


def _refine_cohorts(
    links: DataFrame, projects: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Run one iteration of label propagation.

    Each project votes for the cohort where it is most over-represented, and each organisation is
    assigned the cohort with the highest total vote from its projects.
    """
    vote_weight = F.expr("members_with / take_up - members").alias("vote")
    project_cohorts = (
        skew_join(
            _cohort_project_counts(links, cohorts), _cohort_sizes(cohorts), "cohort"
        )
        .join(projects, "project")
        .groupBy("project")
        .agg(F.max(F.struct(vote_weight, "cohort")).alias("home"))
    )
    votes = (
        skew_join(links, project_cohorts, "project")
        .groupBy("member", "home.cohort")
        .agg(F.sum("home.vote").alias("votes"))
    )
    return votes.groupBy("member").agg(
        F.max(F.struct("votes", "cohort")).cohort.alias("cohort")
    )


def _cohort_project_counts(links: DataFrame, cohorts: DataFrame) -> DataFrame:
    return (
        links.join(cohorts, "member")
        .groupBy("cohort", "project")
        .agg(F.count("*").alias("members_with"))
    )


def _cohort_sizes(cohorts: DataFrame) -> DataFrame:
    return cohorts.groupBy("cohort").agg(F.count("*").alias("members"))
