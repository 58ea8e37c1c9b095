"""Governance datasets and dashboard reports as runnable jobs.

``ReportSettings`` fixes the catalog, the clock and the row caps once per
report run, so every dataset of a run sees the same window.
``GovernanceInputs.load`` reads the eight inputs from a folder of tables and
checks their column contracts; ``Datasets`` builds the seven datasets from
them lazily. The ``*_job`` functions at the bottom run one dataset or report over
the tables in ``base_dir``, with the bundled settings if none are given.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.operators import governance as gov
from custodian.operators import insights, reports
from custodian.session import use_utc
from custodian.operators.graph import lineage_reach
from custodian.sources.tables import (
    GOVERNANCE_INPUTS,
    check_system_tables,
    read_tables,
    readable_tables,
    require_columns,
)

# The bundled jobs report as of noon UTC on the last day the logs cover.
REPORT_CLOCK = datetime(2026, 12, 31, 12, 0, 0, tzinfo=timezone.utc)
REPORT_CATALOG = "prod_sales"
# The owner and date range that the filter jobs apply.
SAMPLE_OWNER = "mira.voss@corp.example"
SAMPLE_DATES = (date(2026, 12, 29), date(2026, 12, 31))


@dataclass(frozen=True)
class ReportSettings:
    catalog: str = REPORT_CATALOG
    as_of: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    days: int = 30
    audit_cap: int | None = 1000
    lineage_cap: int | None = 500
    fresh_hours: int = 24
    stale_hours: int = 72
    # True compares the catalog name exactly instead of as a LIKE pattern.
    literal_catalog: bool = False


BUNDLED_SETTINGS = ReportSettings(as_of=REPORT_CLOCK)


@dataclass(frozen=True)
class GovernanceInputs:
    schema_registry: DataFrame
    schema_tag_log: DataFrame
    table_registry: DataFrame
    schema_grants: DataFrame
    audit_log: DataFrame
    lineage_log: DataFrame
    query_log: DataFrame
    usage_log: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str,
             names: tuple[str, ...] = GOVERNANCE_INPUTS) -> GovernanceInputs:
        """Read the inputs and stop with an error naming any absent required column."""
        tables = read_tables(spark, base_dir, names)
        require_columns(tables)
        return cls(**{n: tables.get(n) for n in GOVERNANCE_INPUTS})


class Datasets:
    """The seven governance datasets of one report run, built lazily."""

    def __init__(self, inputs: GovernanceInputs, settings: ReportSettings):
        self.inputs = inputs
        self.settings = settings

    @cached_property
    def owned_schemas(self) -> DataFrame:
        i = self.inputs
        return gov.owned_schemas(i.schema_tag_log, i.schema_registry, i.table_registry)

    @cached_property
    def schema_permissions(self) -> DataFrame:
        return gov.schema_permissions(self.inputs.schema_grants, self.inputs.schema_tag_log)

    @cached_property
    def table_freshness(self) -> DataFrame:
        s = self.settings
        return gov.table_freshness(self.inputs.table_registry, self.inputs.schema_tag_log,
                                   s.as_of, s.fresh_hours, s.stale_hours)

    @cached_property
    def audit_trail(self) -> DataFrame:
        s = self.settings
        return gov.audit_trail(self.inputs.audit_log, s.as_of, s.days, s.audit_cap)

    @cached_property
    def audit_trail_full(self) -> DataFrame:
        s = self.settings
        return gov.audit_trail(self.inputs.audit_log, s.as_of, s.days, None)

    @cached_property
    def table_lineage(self) -> DataFrame:
        s = self.settings
        return gov.table_lineage(self.inputs.lineage_log, s.catalog, s.as_of, s.days, s.lineage_cap,
                                 literal=s.literal_catalog)

    @cached_property
    def query_activity(self) -> DataFrame:
        s = self.settings
        return gov.query_activity(self.inputs.query_log, s.catalog, s.as_of, s.days,
                                  literal=s.literal_catalog)

    @cached_property
    def consumption(self) -> DataFrame:
        s = self.settings
        return gov.consumption(self.inputs.usage_log, s.as_of, s.days)

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in DATASET_NAMES}

    def register_views(self) -> list[str]:
        """Register the inputs and the seven datasets as temporary views for ad-hoc SQL."""
        names = []
        for name in GOVERNANCE_INPUTS:
            df = getattr(self.inputs, name)
            if df is not None:
                df.createOrReplaceTempView(name)
                names.append(name)
        for name, df in self.as_dict().items():
            if all(getattr(self.inputs, n) is not None for n in DATASET_INPUTS[name]):
                df.createOrReplaceTempView(name)
                names.append(name)
        return names


DATASET_NAMES = ("owned_schemas", "schema_permissions", "table_freshness", "audit_trail",
                 "table_lineage", "query_activity", "consumption")
# The inputs each dataset reads.
DATASET_INPUTS = {
    "owned_schemas": ("schema_tag_log", "schema_registry", "table_registry"),
    "schema_permissions": ("schema_grants", "schema_tag_log"),
    "table_freshness": ("table_registry", "schema_tag_log"),
    "audit_trail": ("audit_log",),
    "table_lineage": ("lineage_log",),
    "query_activity": ("query_log",),
    "consumption": ("usage_log",),
}


def widgets(ds: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The 23 report tables of the three dashboard pages, from the seven datasets."""
    owned, perms, fresh = ds["owned_schemas"], ds["schema_permissions"], ds["table_freshness"]
    trail, lineage = ds["audit_trail"], ds["table_lineage"]
    activity, usage = ds["query_activity"], ds["consumption"]
    return {
        "owner_options": reports.owner_options(owned),
        "schemas_owned": reports.schemas_owned(owned),
        "total_tables": reports.total_tables(fresh),
        "total_grants": reports.total_grants(perms),
        "freshness_issues": reports.freshness_issues(fresh),
        "schema_details": reports.schema_details(owned),
        "grants_by_grantee": reports.grants_by_grantee(perms),
        "permission_details": reports.permission_details(perms),
        "freshness_overview": reports.freshness_overview(fresh),
        "freshness_details": reports.freshness_details(fresh),
        "date_options": reports.date_options(trail),
        "total_audit_events": reports.total_audit_events(trail),
        "unique_users": reports.unique_users(trail),
        "access_over_time": reports.access_over_time(trail),
        "top_accessing_users": reports.top_accessing_users(trail),
        "events_by_type": reports.events_by_type(trail),
        "audit_details": reports.audit_details(trail),
        "lineage_details": reports.lineage_details(lineage),
        "most_derived_tables": reports.most_derived_tables(lineage),
        "lineage_by_entity_type": reports.lineage_by_entity_type(lineage),
        "consumption_over_time": reports.consumption_over_time(usage),
        "most_active_users": reports.most_active_users(activity),
        "queries_over_time": reports.queries_over_time(activity),
    }


def bundled_datasets(spark: SparkSession, base_dir: str,
                     names: tuple[str, ...] = GOVERNANCE_INPUTS,
                     settings: ReportSettings = BUNDLED_SETTINGS) -> Datasets:
    use_utc(spark)
    return Datasets(GovernanceInputs.load(spark, base_dir, names), settings)


# Dataset jobs --------------------------------------------------------------------

OWNED = ("schema_tag_log", "schema_registry", "table_registry",)
PERMS = ("schema_grants", "schema_tag_log",)
FRESH = ("table_registry", "schema_tag_log",)
AUDIT = ("audit_log",)
LINEAGE = ("lineage_log",)
QUERIES = ("query_log",)
USAGE = ("usage_log",)


def owned_schemas_job(spark: SparkSession, base_dir: str,
                      settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Schemas with a business owner, their description, creation time and base-table count."""
    return bundled_datasets(spark, base_dir, OWNED, settings).owned_schemas


def schema_permissions_job(spark: SparkSession, base_dir: str,
                           settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Grants on owned schemas with each schema's business owner."""
    return bundled_datasets(spark, base_dir, PERMS, settings).schema_permissions


def table_freshness_job(spark: SparkSession, base_dir: str,
                        settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Owned base tables classified Fresh / Stale / Critical, newest change first."""
    return bundled_datasets(spark, base_dir, FRESH, settings).table_freshness


def audit_trail_job(spark: SparkSession, base_dir: str,
                    settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """The newest 1,000 catalog audit events of the last 30 days."""
    return bundled_datasets(spark, base_dir, AUDIT, settings).audit_trail


def audit_trail_full_job(spark: SparkSession, base_dir: str,
                         settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Every catalog audit event of the last 30 days."""
    return bundled_datasets(spark, base_dir, AUDIT, settings).audit_trail_full


def table_lineage_job(spark: SparkSession, base_dir: str,
                      settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """The newest 500 lineage edges of the last 30 days touching the report catalog."""
    return bundled_datasets(spark, base_dir, LINEAGE, settings).table_lineage


def table_lineage_full_job(spark: SparkSession, base_dir: str,
                           settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Every lineage edge of the last 30 days touching the report catalog."""
    ds = bundled_datasets(spark, base_dir, LINEAGE, settings)
    s = ds.settings
    return gov.table_lineage(ds.inputs.lineage_log, s.catalog, s.as_of, s.days, None)


def query_activity_job(spark: SparkSession, base_dir: str,
                       settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Daily finished-query activity per user for statements matching the catalog pattern."""
    return bundled_datasets(spark, base_dir, QUERIES, settings).query_activity


def query_activity_literal_job(spark: SparkSession, base_dir: str,
                               settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Daily finished-query activity per user for statements containing the catalog name verbatim."""
    ds = bundled_datasets(spark, base_dir, QUERIES, settings)
    s = ds.settings
    return gov.query_activity(ds.inputs.query_log, s.catalog, s.as_of, s.days, literal=True)


def consumption_job(spark: SparkSession, base_dir: str,
                    settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Daily usage per SKU and originating product over the last 30 days."""
    return bundled_datasets(spark, base_dir, USAGE, settings).consumption


def log_health_job(spark: SparkSession, base_dir: str,
                   settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Rows dated since yesterday in the audit and lineage logs."""
    ds = bundled_datasets(spark, base_dir, AUDIT + LINEAGE, settings)
    return gov.log_health(ds.inputs.audit_log, ds.inputs.lineage_log, ds.settings.as_of)


def check_system_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Presence and type of every column the governance datasets read."""
    return check_system_tables(spark, readable_tables(spark, base_dir, GOVERNANCE_INPUTS))


# Report jobs ---------------------------------------------------------------------

def owner_options_job(spark: SparkSession, base_dir: str,
                      settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Owner filter choices with the number of owned-schema rows each selects."""
    ds = bundled_datasets(spark, base_dir, OWNED, settings)
    return reports.owner_options(ds.owned_schemas)


def filter_owner_job(spark: SparkSession, base_dir: str,
                     settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Owned-schema rows of the sample owner."""
    ds = bundled_datasets(spark, base_dir, OWNED, settings)
    return reports.filter_owner(ds.owned_schemas, SAMPLE_OWNER)


def schemas_owned_job(spark: SparkSession, base_dir: str,
                      settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Counter: owned-schema rows."""
    return reports.schemas_owned(bundled_datasets(spark, base_dir, OWNED, settings).owned_schemas)


def total_tables_job(spark: SparkSession, base_dir: str,
                     settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Counter: owned base tables."""
    return reports.total_tables(bundled_datasets(spark, base_dir, FRESH, settings).table_freshness)


def total_grants_job(spark: SparkSession, base_dir: str,
                     settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Counter: grant rows on owned schemas."""
    return reports.total_grants(bundled_datasets(spark, base_dir, PERMS, settings).schema_permissions)


def freshness_issues_job(spark: SparkSession, base_dir: str,
                         settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Counter: owned base tables that are not Fresh."""
    return reports.freshness_issues(bundled_datasets(spark, base_dir, FRESH, settings).table_freshness)


def schema_details_job(spark: SparkSession, base_dir: str,
                       settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Owned schemas with owner, description and base-table count."""
    return reports.schema_details(bundled_datasets(spark, base_dir, OWNED, settings).owned_schemas)


def grants_by_grantee_job(spark: SparkSession, base_dir: str,
                          settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Grant counts per grantee and privilege, grantees with most grants first."""
    return reports.grants_by_grantee(bundled_datasets(spark, base_dir, PERMS, settings).schema_permissions)


def permission_details_job(spark: SparkSession, base_dir: str,
                           settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Grants on owned schemas."""
    return reports.permission_details(bundled_datasets(spark, base_dir, PERMS, settings).schema_permissions)


def freshness_overview_job(spark: SparkSession, base_dir: str,
                           settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Owned base tables per freshness status."""
    return reports.freshness_overview(bundled_datasets(spark, base_dir, FRESH, settings).table_freshness)


def freshness_details_job(spark: SparkSession, base_dir: str,
                          settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Owned base tables with last change, age, status and last writer, newest first."""
    return reports.freshness_details(bundled_datasets(spark, base_dir, FRESH, settings).table_freshness)


def date_options_job(spark: SparkSession, base_dir: str,
                     settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Date filter choices: capped audit rows per event date."""
    return reports.date_options(bundled_datasets(spark, base_dir, AUDIT, settings).audit_trail)


def filter_dates_job(spark: SparkSession, base_dir: str,
                     settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Capped audit trail rows dated within the sample date range."""
    trail = bundled_datasets(spark, base_dir, AUDIT, settings).audit_trail
    return reports.filter_dates(trail, *SAMPLE_DATES)


def total_audit_events_job(spark: SparkSession, base_dir: str,
                           settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Counter: audit events on the audit page (capped trail)."""
    return reports.total_audit_events(bundled_datasets(spark, base_dir, AUDIT, settings).audit_trail)


def unique_users_job(spark: SparkSession, base_dir: str,
                     settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Counter: distinct users among the capped audit trail."""
    return reports.unique_users(bundled_datasets(spark, base_dir, AUDIT, settings).audit_trail)


def access_over_time_job(spark: SparkSession, base_dir: str,
                         settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Capped audit events per UTC day and action."""
    return reports.access_over_time(bundled_datasets(spark, base_dir, AUDIT, settings).audit_trail)


def top_accessing_users_job(spark: SparkSession, base_dir: str,
                            settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Capped audit events per user, busiest first."""
    return reports.top_accessing_users(bundled_datasets(spark, base_dir, AUDIT, settings).audit_trail)


def events_by_type_job(spark: SparkSession, base_dir: str,
                       settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Capped audit events per action."""
    return reports.events_by_type(bundled_datasets(spark, base_dir, AUDIT, settings).audit_trail)


def audit_details_job(spark: SparkSession, base_dir: str,
                      settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Capped audit events, newest first."""
    return reports.audit_details(bundled_datasets(spark, base_dir, AUDIT, settings).audit_trail)


def lineage_details_job(spark: SparkSession, base_dir: str,
                        settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Capped lineage edges touching the catalog, newest first."""
    return reports.lineage_details(bundled_datasets(spark, base_dir, LINEAGE, settings).table_lineage)


def most_derived_tables_job(spark: SparkSession, base_dir: str,
                            settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Capped lineage edge events per target table, most derived first."""
    return reports.most_derived_tables(bundled_datasets(spark, base_dir, LINEAGE, settings).table_lineage)


def lineage_by_entity_type_job(spark: SparkSession, base_dir: str,
                               settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Capped lineage edge events per producing entity type."""
    return reports.lineage_by_entity_type(bundled_datasets(spark, base_dir, LINEAGE, settings).table_lineage)


def consumption_over_time_job(spark: SparkSession, base_dir: str,
                              settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Daily usage per originating product, summed across SKUs."""
    return reports.consumption_over_time(bundled_datasets(spark, base_dir, USAGE, settings).consumption)


def most_active_users_job(spark: SparkSession, base_dir: str,
                          settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Finished catalog queries per user over 30 days, most active first."""
    return reports.most_active_users(bundled_datasets(spark, base_dir, QUERIES, settings).query_activity)


def queries_over_time_job(spark: SparkSession, base_dir: str,
                          settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Finished catalog queries per UTC day."""
    return reports.queries_over_time(bundled_datasets(spark, base_dir, QUERIES, settings).query_activity)


# Cross-dataset jobs ----------------------------------------------------------------

def owner_scorecard_job(spark: SparkSession, base_dir: str,
                        settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """The ownership page's four counters for every business owner."""
    ds = bundled_datasets(spark, base_dir, OWNED + ("schema_grants",), settings)
    return insights.owner_scorecard(ds.owned_schemas, ds.schema_permissions, ds.table_freshness)


def user_activity_summary_job(spark: SparkSession, base_dir: str,
                              settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Per user: catalog audit events, distinct objects and finished queries over 30 days."""
    ds = bundled_datasets(spark, base_dir, AUDIT + QUERIES, settings)
    return insights.user_activity_summary(ds.audit_trail_full, ds.query_activity)


def critical_tables_read_job(spark: SparkSession, base_dir: str,
                             settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Critical owned tables that audit events show still being read."""
    ds = bundled_datasets(spark, base_dir, FRESH + AUDIT, settings)
    return insights.critical_tables_read(ds.table_freshness, ds.audit_trail_full)


def unique_users_approx_job(spark: SparkSession, base_dir: str,
                            settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Approximate distinct users among the uncapped catalog audit events."""
    return insights.unique_users_approx(bundled_datasets(spark, base_dir, AUDIT, settings).audit_trail_full)


def query_duration_quantiles_job(spark: SparkSession, base_dir: str,
                                 settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Approximate median and p95 duration of finished queries per user, all dates."""
    ds = bundled_datasets(spark, base_dir, QUERIES, settings)
    return insights.query_duration_quantiles(ds.inputs.query_log)


def top_objects_approx_job(spark: SparkSession, base_dir: str,
                           settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Catalog objects holding at least 1% of the uncapped audit events."""
    return insights.top_objects_approx(bundled_datasets(spark, base_dir, AUDIT, settings).audit_trail_full)


def unowned_schemas_job(spark: SparkSession, base_dir: str,
                        settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Registered schemas without an exact business_owner tag, with likely misspelt owner tags."""
    ds = bundled_datasets(spark, base_dir, OWNED, settings)
    i = ds.inputs
    return insights.unowned_schemas(i.schema_tag_log, i.schema_registry, i.table_registry)


def query_failures_job(spark: SparkSession, base_dir: str,
                       settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Finished, failed and canceled statements mentioning the catalog per user and day."""
    ds = bundled_datasets(spark, base_dir, QUERIES, settings)
    s = ds.settings
    return insights.query_failures(ds.inputs.query_log, s.catalog, s.as_of, s.days)


def grant_gaps_job(spark: SparkSession, base_dir: str,
                   settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Readers of owned schemas without USE SCHEMA, attributed to the schema's owner."""
    ds = bundled_datasets(spark, base_dir, PERMS, settings)
    return insights.grant_gaps(ds.inputs.schema_grants, ds.inputs.schema_tag_log)


def stale_upstreams_job(spark: SparkSession, base_dir: str,
                        settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Critical owned tables that still feed downstream tables, with the size of their reach."""
    ds = bundled_datasets(spark, base_dir, FRESH + LINEAGE, settings)
    starts = insights.critical_tables(ds.table_freshness).select(F.col("full_name").alias("table"))
    return insights.stale_upstreams(ds.table_freshness, lineage_reach(spark, ds.inputs.lineage_log, starts))


def owner_access_job(spark: SparkSession, base_dir: str,
                     settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Catalog audit events of the last 30 days on each owner's schemas, per user."""
    ds = bundled_datasets(spark, base_dir, AUDIT + ("schema_tag_log",), settings)
    return insights.owner_access(ds.audit_trail_full, ds.inputs.schema_tag_log)


def dormant_tables_job(spark: SparkSession, base_dir: str,
                       settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Owned base tables that no catalog audit read named in the last 30 days."""
    ds = bundled_datasets(spark, base_dir, FRESH + AUDIT, settings)
    return insights.dormant_tables(ds.table_freshness, ds.audit_trail_full)


def consumption_by_unit_job(spark: SparkSession, base_dir: str,
                            settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Daily usage per SKU, product and unit over the last 30 days, with correction counts."""
    ds = bundled_datasets(spark, base_dir, USAGE, settings)
    return insights.consumption_by_unit(ds.inputs.usage_log, ds.settings.as_of, ds.settings.days)


def table_query_counts_job(spark: SparkSession, base_dir: str,
                           settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Tables named in finished statements of the last 30 days, with statement and user counts."""
    ds = bundled_datasets(spark, base_dir, QUERIES + ("table_registry",), settings)
    return insights.table_query_counts(ds.inputs.query_log, ds.inputs.table_registry,
                                       ds.settings.as_of, ds.settings.days)
