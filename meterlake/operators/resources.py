"""Cloud resource inventory. These operators only build reports and plans; none of them calls a cloud API."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.entries import has_entry, with_entry

COST_TAG = "project"

# Resource kinds by billing model: billed while idle, billed while running, and free to keep.
IDLE_KINDS = (
    "ml endpoint",
    "ml endpoint-config",
    "ml notebook-instance",
    "registry repository",
    "vault secret",
    "compute security-group",
    "compute key-pair",
)
JOB_KINDS = ("ml training-job", "ml processing-job", "ml transform-job")
FREE_KINDS = (
    "fn function",
    "ml model",
    "catalog crawler",
    "catalog database",
    "iam role",
    "config parameter",
    "watch alarm",
)

# Services whose resources are provisioned manually, so no job applies the cost tag to them.
MANUALLY_PROVISIONED_SERVICES = ("store", "fn", "catalog", "compute", "config", "logs")


def _service() -> Column:
    return F.get(F.split("resource_name", ":"), 2)


def _resource_type_and_name() -> Column:
    return F.get(F.split("resource_name", ":"), 5)


def filter_project_resources(resources: DataFrame, project: str) -> DataFrame:
    """Return the resources tagged for ``project``, adding ``kind`` (e.g. "ml endpoint"; null if unparseable)."""
    kind = F.concat(
        _service(), F.lit(" "), F.substring_index(_resource_type_and_name(), "/", 1)
    )
    return resources.where(has_entry("tags", COST_TAG, project)).withColumn(
        "kind", kind
    )


def plan_teardown_actions(
    resources: DataFrame, project: str, levels: Sequence[str]
) -> DataFrame:
    """List resources to stop or delete. Level ``default`` marks billable resources; ``all`` marks free ones."""
    kind, status = F.col("kind"), F.col("status")
    is_running_job = kind.isin(*JOB_KINDS) & (status == "InProgress")
    is_running_notebook = (kind == "ml notebook-instance") & (status == "InService")
    actions = filter_project_resources(resources, project).select(
        "resource_name",
        "kind",
        F.when(kind.isin(*IDLE_KINDS) | is_running_job, "default")
        .when(kind.isin(*FREE_KINDS), "all")
        .alias("level"),
        F.when(is_running_job | is_running_notebook, "stop")
        .otherwise("delete")
        .alias("action"),
    )
    return actions.where(F.col("level").isin(*levels))


def with_cost_tag(resources: DataFrame, project: str) -> DataFrame:
    """Set the project's cost tag on manually provisioned resources, preserving their other tags. Idempotent."""
    is_role = (_service() == "iam") & _resource_type_and_name().startswith("role/")
    new_tags = F.when(
        _service().isin(*MANUALLY_PROVISIONED_SERVICES) | is_role,
        with_entry("tags", COST_TAG, project),
    )
    return resources.withColumn("tags", new_tags.otherwise(F.col("tags")))


def explode_tags(resources: DataFrame) -> DataFrame:
    """Return one row per resource and tag, with the tag's 1-based position in the array."""
    return resources.select("resource_name", F.posexplode("tags")).select(
        "resource_name",
        (F.col("pos") + 1).alias("tag_no"),
        F.col("col.name").alias("tag_name"),
        F.col("col.value").alias("tag_value"),
    )
