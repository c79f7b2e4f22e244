"""Lead scoring: how fast and how well was each lead of a month handled?

The plan, for one scoring month (or for many at once, keyed by ``score_month``):

* eligible leads - the month's leads of the scored product, without the test
  sentinel, unnamed leads or names containing "test"; ``sold`` when the lead's
  account is a customer account.
* matched interactions - interactions tagged for the product whose id list
  mentions a lead of the month.  Mentions are substring matches, found through
  ``containment_bridge`` as a hash join on list text (never a nested loop).
* first response - the earliest matched interaction at or after entry, its
  channel, and the business hours until it.
* list history - for every id list a lead appears in, the next lead of that list
  and the previous lead's status (a person returning under the same contact).
* activity counts - matched interactions between the lead's entry and the next
  lead of the list.
* flags, tier and score.

Interactions are joined once, by list text, to the (list, lead) pairs of the
month, and added up in the same step; every later step runs on per-lead or
per-list rows.  The switchboard list that carries a large share of all
interactions is one join key: adaptive execution can split its partition, since
the sums that follow are keyed by lead and combine before their own shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens import DEFAULT_AS_OF
from bizlens.functions.calendar import add_months, as_date, business_hours, month_start, with_business_hours
from bizlens.functions.sql import business_hours_sql, register_sql_functions
from bizlens.functions.text import full_name, placeholder_to, yes_no
from bizlens.operators.idlists import containment_bridge, member_bridge, split_members
from bizlens.session import checkpointed
from bizlens.sources.sinks import dataset_namespace, overwrite_partitions, replace_table, table_location
from bizlens.sources.tables import Tables

SCORED_PRODUCT = "product_a"
INTERACTION_TAG = "lead - product_a"
# The CRM's fixed placeholder record, never a real lead.
SENTINEL_LEAD = "xxxxxxxx-xxxx-xxxx-xxxx-xxxxxxxxxxxx"
SLA_HOURS = 4
EXCELLENT_MAX_HOURS = 2
STALE_NEW_LIFETIME = 1
OVERDUE_LIFETIME = 5

# Entry channel from the first interaction's type.
CHANNELS = {"call": "Phone", "omni_channel": "WhatsApp", "email": "Email"}
# Tier points; a sold and converted lead adds SOLD_BONUS.
TIER_POINTS = {"Critical": 1, "Problematic": 2, "Good": 3, "Excellent": 5}
SOLD_BONUS = 5

FLAGS = [
    "sla_breach", "stale_new", "zero_contact", "unassigned", "returning_lost", "no_outbound_calls",
    "overdue_lifetime",
]

SCORE_COLUMNS = [
    "leadid", "full_name", "date_entered", "lead_source", "country", "assign_to", "status", "sold",
    "leadlifetime", "first_interaction_at", "first_response_hours", "entry_channel", "is_returning",
    "previous_leadids", "previous_status", "total_interactions", "answered_calls", "unanswered_calls",
    "whatsapp_messages", "emails", *FLAGS, "lead_quality", "lead_total_score",
]

COUNTS = ["total_interactions", "answered_calls", "unanswered_calls", "whatsapp_messages", "emails"]
HISTORY_KEY = ["score_month", "leadid", "next_date_entered", "previous_status", "is_returning", "previous_leadids"]


def ntz(day: dt.date) -> Column:
    """Midnight of ``day`` as a TIMESTAMP_NTZ literal (no session-zone shift)."""
    return F.expr(f"TIMESTAMP_NTZ'{day.isoformat()} 00:00:00'")


@dataclass(frozen=True)
class ScoringScope:
    """Which months are scored.

    ``first_month``..``last_month`` are month starts.  With ``open_ended`` (the
    live current-month job) eligible leads have no upper entry bound and all
    belong to ``first_month``; otherwise each lead belongs to its entry month.
    """

    first_month: dt.date
    last_month: dt.date
    open_ended: bool = False

    @classmethod
    def current(cls, as_of: str | dt.date) -> "ScoringScope":
        start = as_date(as_of).replace(day=1)
        return cls(start, start, open_ended=True)

    @classmethod
    def months(cls, first: dt.date, last: dt.date) -> "ScoringScope":
        return cls(first.replace(day=1), last.replace(day=1), open_ended=False)

    @property
    def end(self) -> dt.date:
        return add_months(self.last_month, 1)

    def in_months(self, ts: Column) -> Column:
        return (ts >= ntz(self.first_month)) & (ts < ntz(self.end))

    def eligible_range(self, ts: Column) -> Column:
        return ts >= ntz(self.first_month) if self.open_ended else self.in_months(ts)

    def month_of(self, ts: Column) -> Column:
        return F.lit(self.first_month) if self.open_ended else month_start(ts)


LEAD_FIELDS = [
    "leadid", "first_name", "last_name", "date_entered", "lead_source", "country", "assign_to", "status",
    "leadlifetime", "accountid",
]


def _exclusion_reason() -> Column:
    name = full_name("first_name", "last_name")
    return (
        F.when(F.col("leadid") == SENTINEL_LEAD, F.lit("sentinel"))
        .when(F.col("first_name").isNull() | F.col("last_name").isNull(), F.lit("missing_name"))
        .when(F.lower(name).contains("test"), F.lit("test_name"))
    )


def scoped_leads(leads: DataFrame, scope: ScoringScope) -> DataFrame:
    """Distinct rows of the scored product's leads in scope, each with its reason for exclusion (or NULL)."""
    date = F.col("date_entered")
    return (
        leads.filter((F.col("product") == SCORED_PRODUCT) & scope.eligible_range(date))
        .select(*LEAD_FIELDS)
        .distinct()
        .withColumn("score_month", scope.month_of(date))
        .withColumn("exclusion", _exclusion_reason())
    )


def eligible_leads(leads: DataFrame, customers: DataFrame, scope: ScoringScope) -> DataFrame:
    """Eligible leads with full name, cleaned country and sold flag (one row per lead and month)."""
    accounts = customers.select(F.col("accountid").alias("customer_account")).distinct()
    kept = scoped_leads(leads, scope).filter(F.col("exclusion").isNull())
    return kept.join(accounts, kept.accountid == accounts.customer_account, "left").select(
        "score_month", "leadid", full_name("first_name", "last_name").alias("full_name"), "date_entered",
        "lead_source", placeholder_to("country", ("0", ""), "None").alias("country"), "assign_to", "status",
        "leadlifetime", yes_no(F.col("customer_account").isNotNull()).alias("sold"),
    )


def quarantined_leads(leads: DataFrame, scope: ScoringScope) -> DataFrame:
    """In-scope leads excluded from scoring, with the first rule that excluded them."""
    return scoped_leads(leads, scope).filter(F.col("exclusion").isNotNull()).select(
        "leadid", "first_name", "last_name", F.col("exclusion").alias("reason")
    ).dropDuplicates(["leadid"])


def channel_of(interaction: Column) -> Column:
    """Entry channel label of an interaction type; anything unknown (or none) is 'Unknown'."""
    expr = F.when(F.lit(False), F.lit(None))
    for raw, label in CHANNELS.items():
        expr = expr.when(interaction == raw, F.lit(label))
    return expr.otherwise(F.lit("Unknown"))


def contact_status() -> Column:
    """Status of an interaction; an e-mail is always 'Sent', so that it never counts as an answered call."""
    return F.when(F.col("interaction") == "email", F.lit("Sent")).otherwise(F.col("status"))


class LeadScoring:
    """All intermediate relations of lead scoring for a scope, built lazily.

    ``match`` says when an id list names a lead: ``substring``, as the source system
    does, finds its id anywhere in the text; ``token`` wants it as a whole member.
    """

    def __init__(self, leads: DataFrame, customers: DataFrame, interactions: DataFrame,
                 scope: ScoringScope, business_hours_clamp: bool = False, match: str = "substring"):
        if match not in ("substring", "token"):
            raise ValueError(f"match must be substring or token, not {match}")
        self.name_lists = containment_bridge if match == "substring" else member_bridge
        self.scope = scope
        self.clamp = business_hours_clamp
        self.leads = leads
        self.customers = customers
        self.tagged = interactions.filter(F.col("products") == INTERACTION_TAG)
        self._cache: dict[str, DataFrame] = {}

    def _memo(self, name: str, build: Callable[[], DataFrame], stored: bool = False) -> DataFrame:
        """Build each relation once.  A small one that several steps read is ``stored``, which keeps their plans short."""
        if name not in self._cache:
            self._cache[name] = checkpointed(build()) if stored else build()
        return self._cache[name]

    @property
    def eligible(self) -> DataFrame:
        return self._memo("eligible", lambda: eligible_leads(self.leads, self.customers, self.scope), stored=True)

    @property
    def bridge(self) -> DataFrame:
        """(customer_ids, leadid) for every scored-product lead in scope named in a tagged list."""
        def build():
            date = F.col("date_entered")
            ids = self.leads.filter(
                (F.col("product") == SCORED_PRODUCT) & (self.scope.in_months(date) | self.scope.eligible_range(date))
            ).select("leadid")
            return self.name_lists(self.tagged.select("customer_ids"), ids)
        return self._memo("bridge", build)

    @property
    def matched_lists(self) -> DataFrame:
        """Distinct (customer_ids, score_month): lists naming a lead entered in that month."""
        def build():
            month_leads = self.leads.filter(
                (F.col("product") == SCORED_PRODUCT) & self.scope.in_months(F.col("date_entered"))
            ).select("leadid", month_start("date_entered").alias("score_month")).distinct()
            return self.bridge.join(month_leads, "leadid").select("customer_ids", "score_month").distinct()
        return self._memo("matched_lists", build)

    @property
    def matched_interactions(self) -> DataFrame:
        """Tagged interactions of each month's matched lists, normalised to eleven columns."""
        def build():
            return self.tagged.join(self.matched_lists, "customer_ids").select(
                "score_month", "customer_ids", F.col("interaction").alias("interaction_type"), "date", "duration",
                F.coalesce(F.col("direction"), F.lit("NONE")).alias("direction"),
                contact_status().alias("status"),
                "phone_number", F.col("admin_user_name").alias("user_name"), "department", "from_email",
                "to_email",
            )
        return self._memo("matched_interactions", build)

    @property
    def lead_lists(self) -> DataFrame:
        """(score_month, leadid, customer_ids, date_entered) for eligible leads in matched lists."""
        def build():
            lead_entry = self.eligible.select("score_month", "leadid", "date_entered")
            return self.bridge.join(lead_entry, "leadid").join(self.matched_lists, ["customer_ids", "score_month"])
        return self._memo("lead_lists", build, stored=True)

    @property
    def activity(self) -> DataFrame:
        """One row per eligible lead with matched interactions since its entry, summed in ``spans``.

        A span ends (``until``) where the next lead of one of the lead's lists
        enters; the last one has no end.  Each also holds its first interaction.
        """
        def build():
            ends = self.history.groupBy("score_month", "leadid").agg(F.collect_set("next_date_entered").alias("ends"))
            lists = self.lead_lists.join(ends, ["score_month", "leadid"])
            events = self.tagged.select("customer_ids", "date", "interaction", contact_status().alias("status"))
            until = F.array_min(F.filter("ends", lambda end: end > F.col("date")))
            spans = events.join(lists, "customer_ids").filter(F.col("date") >= F.col("date_entered")).groupBy(
                "score_month", "leadid", until.alias("until")
            ).agg(
                F.count(F.lit(1)).alias("total_interactions"),
                F.count_if(F.col("status") == "answered").alias("answered_calls"),
                F.count_if(F.col("status") == "not_answered").alias("unanswered_calls"),
                F.count_if(F.col("interaction") == "omni_channel").alias("whatsapp_messages"),
                F.count_if(F.col("interaction") == "email").alias("emails"),
                F.min(F.struct("date", F.col("interaction").isNull().alias("no_type"), "interaction")).alias("first"),
            )
            return spans.groupBy("score_month", "leadid").agg(
                F.collect_list(F.struct("until", *COUNTS, "first")).alias("spans")
            )
        return self._memo("activity", build)

    @property
    def first_responses(self) -> DataFrame:
        def build():
            first = self.activity.select("score_month", "leadid", F.array_min("spans.first").alias("first"))
            joined = self.eligible.join(first, ["score_month", "leadid"], "left")
            at = F.col("first.date")
            return joined.select(
                *[c for c in self.eligible.columns],
                at.alias("first_interaction_at"),
                channel_of(F.col("first.interaction")).alias("entry_channel"),
                F.expr(f"CASE WHEN first.date IS NULL THEN CAST(NULL AS DOUBLE) "
                       f"ELSE {business_hours_sql('date_entered', 'first.date', self.clamp)} END")
                .alias("first_response_hours"),
            )
        return self._memo("first_responses", build)

    @property
    def list_members(self) -> DataFrame:
        """Distinct (score_month, customer_ids, member, list_size) of the lists of eligible leads."""
        def build():
            lists = self.lead_lists.select("score_month", "customer_ids").distinct()
            return split_members(lists).select("score_month", "customer_ids", "member", "list_size").dropDuplicates(
                ["score_month", "customer_ids", "member"]
            )
        return self._memo("list_members", build)

    @property
    def history(self) -> DataFrame:
        """Per eligible lead: distinct (next entry, previous status, returning, other ids) over its lists."""
        def build():
            member_lead = self.eligible.select(
                "score_month", F.col("leadid").alias("member"), F.col("date_entered").alias("member_entered"),
                F.col("status").alias("member_status"), F.lit(True).alias("is_lead"),
            )
            order = Window.partitionBy("score_month", "customer_ids").orderBy(
                F.col("member_entered").asc_nulls_last(), F.col("member").asc()
            )
            members = self.list_members.join(member_lead, ["score_month", "member"], "left")
            ordered = members.select(
                "score_month", "member", "is_lead",
                F.lead("member_entered").over(order).alias("next_date_entered"),
                F.lag("member_status").over(order).alias("previous_status"),
                yes_no((F.col("member") != "") & (F.col("list_size") > 1)).alias("is_returning"),
                F.array_join(F.array_remove(F.split("customer_ids", ",", -1), F.col("member")), ",")
                .alias("previous_leadids"),
            )
            in_lists = ordered.filter(F.col("is_lead")).select(
                "score_month", F.col("member").alias("leadid"), "next_date_entered", "previous_status",
                "is_returning", "previous_leadids",
            ).distinct()
            alone = self.eligible.select("score_month", "leadid").join(
                in_lists.select("score_month", "leadid"), ["score_month", "leadid"], "left_anti"
            ).select(
                "score_month", "leadid", F.lit(None).cast("timestamp_ntz").alias("next_date_entered"),
                F.lit(None).cast("string").alias("previous_status"), F.lit("N").alias("is_returning"),
                F.lit("None").alias("previous_leadids"),
            )
            return in_lists.unionByName(alone)
        return self._memo("history", build, stored=True)

    @property
    def interaction_counts(self) -> DataFrame:
        """Per history row: matched interactions from entry up to the next lead of the list."""
        def build():
            end = F.col("next_date_entered")
            covered = F.filter("spans", lambda span: end.isNull() | (span["until"] <= end))
            rows = self.history.join(self.activity, ["score_month", "leadid"], "left").withColumn("covered", covered)
            totals = [
                F.coalesce(F.aggregate(f"covered.{name}", F.lit(0).cast("bigint"), lambda a, b: a + b), F.lit(0)).alias(name)
                for name in COUNTS
            ]
            return rows.select(*HISTORY_KEY, *totals)
        return self._memo("interaction_counts", build)

    @property
    def scores(self) -> DataFrame:
        def build():
            rows = self.interaction_counts.join(self.first_responses, ["score_month", "leadid"])
            return with_flags_and_score(rows).select("score_month", *SCORE_COLUMNS)
        return self._memo("scores", build)


def with_flags_and_score(rows: DataFrame) -> DataFrame:
    """The seven Y/N problem flags, the quality tier and the total score (a NULL test gives 'N')."""
    h = F.col("first_response_hours")
    life = F.col("leadlifetime")
    status = F.col("status")
    tests = {
        "sla_breach": h > SLA_HOURS,
        "stale_new": (status == "New") & (life > STALE_NEW_LIFETIME),
        "zero_contact": (F.col("total_interactions") == 0) & (status != "Converted")
        & (F.col("lead_source") != "Internet Site"),
        "unassigned": F.col("assign_to") == "unassigned",
        "returning_lost": (F.col("is_returning") == "Y") & (F.col("previous_status") != "Converted") & (h > SLA_HOURS),
        "no_outbound_calls": (F.col("answered_calls") == 0) & (F.col("unanswered_calls") == 0),
        "overdue_lifetime": life >= OVERDUE_LIFETIME,
    }
    rows = rows.withColumns({name: yes_no(test) for name, test in tests.items()})
    y = {name: F.col(name) == "Y" for name in FLAGS}
    critical = y["sla_breach"] | y["unassigned"] | y["returning_lost"] | y["overdue_lifetime"]
    problematic = y["stale_new"] | y["zero_contact"] | y["no_outbound_calls"]
    excellent = (F.col("answered_calls") >= 1) & (h <= EXCELLENT_MAX_HOURS) & (life < OVERDUE_LIFETIME)
    tier = (
        F.when(critical, F.lit("Critical"))
        .when(problematic, F.lit("Problematic"))
        .when(excellent, F.lit("Excellent"))
        .otherwise(F.lit("Good"))
    )
    points = F.when(F.lit(False), F.lit(None))
    for name, value in TIER_POINTS.items():
        points = points.when(F.col("lead_quality") == name, F.lit(value))
    bonus = F.when((F.col("sold") == "Y") & (status == "Converted"), F.lit(SOLD_BONUS)).otherwise(F.lit(0))
    tiered = rows.withColumn("lead_quality", tier)
    return tiered.withColumn("lead_total_score", (points + bonus).cast("int"))


# ---------------------------------------------------------------------------
# Jobs over a folder of extracts
# ---------------------------------------------------------------------------

def _scoring(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> LeadScoring:
    t = Tables(spark, source_dir)
    return LeadScoring(t.leads, t.customers, t.interactions, ScoringScope.current(as_of))


def matched_interactions(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """This month's matched interactions; also registers them as the SQL table function
    ``matched_interactions(as_of)`` (and ``business_hours``) for ad-hoc SQL."""
    t = Tables(spark, source_dir)
    register_sql_functions(spark, t.leads, t.interactions)
    return _scoring(spark, source_dir, as_of).matched_interactions.drop("score_month")


def current_month_leads(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _scoring(spark, source_dir, as_of).eligible.drop("score_month")


def first_response_times(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """First response per eligible lead; also registers the ``business_hours`` SQL function."""
    register_sql_functions(spark)
    return _scoring(spark, source_dir, as_of).first_responses.select(
        "leadid", "date_entered", "first_interaction_at", "entry_channel", "first_response_hours"
    )


def lead_list_members(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _scoring(spark, source_dir, as_of).list_members.select("customer_ids", "member", "list_size")


def lead_history(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _scoring(spark, source_dir, as_of).history.drop("score_month")


def lead_interaction_counts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _scoring(spark, source_dir, as_of).interaction_counts.drop("score_month")


def lead_quality_tiers(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _scoring(spark, source_dir, as_of).scores.select("leadid", "previous_leadids", *FLAGS, "lead_quality",
                                                            "lead_total_score")


SCORE_TABLE = "lead_scores"
QUARANTINE_TABLE = "lead_scores_quarantine"


def one_per_lead(scores: DataFrame) -> DataFrame:
    """Of a lead's score rows, the one that covers most interactions (then the one naming most other leads)."""
    order = Window.partitionBy("leadid").orderBy(
        F.desc("total_interactions"), F.desc(F.length("previous_leadids")), "previous_leadids", F.asc_nulls_last("previous_status"))
    return scores.withColumn("place", F.row_number().over(order)).filter("place = 1").drop("place")


def lead_scores(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, one_row_per_lead: bool = False) -> DataFrame:
    """The current month's score rows, computed (not stored).

    A lead found in lists with different members has a row for each, unless ``one_row_per_lead`` is set.
    """
    scores = _scoring(spark, source_dir, as_of).scores.drop("score_month")
    return one_per_lead(scores) if one_row_per_lead else scores


def lead_score_load(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Score the current month and replace the warehouse score table in one step.

    The new version becomes visible only after it is fully written; the stored
    table is returned and exposed as the ``lead_scores`` SQL view.
    """
    scoring = _scoring(spark, source_dir, as_of)
    return replace_table(scoring.scores.drop("score_month"), SCORE_TABLE, view=SCORE_TABLE,
                         namespace=dataset_namespace(source_dir))


def lead_score_quarantine(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Excluded current-month leads with their reason, stored beside the score table."""
    rows = quarantined_leads(Tables(spark, source_dir).leads, ScoringScope.current(as_of))
    return replace_table(rows, QUARANTINE_TABLE, namespace=dataset_namespace(source_dir))


BACKFILL_TABLE = "lead_scores_by_month"


def lead_score_backfill(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                        first_month: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Scores of every month from ``first_month`` to the month of ``as_of``, as of each month's end.

    All months are computed in one plan keyed by ``score_month`` and written one
    partition per month; re-running a month replaces only its partition.
    """
    t = Tables(spark, source_dir)
    scope = ScoringScope.months(first_month, as_date(as_of))
    scoring = LeadScoring(t.leads, t.customers, t.interactions, scope)
    rows = scoring.scores.select(
        "score_month", "leadid", "first_response_hours", "is_returning", "previous_leadids",
        "total_interactions", "lead_quality", "lead_total_score",
    )
    path = table_location(spark, BACKFILL_TABLE, dataset_namespace(source_dir))
    overwrite_partitions(rows, path, ["score_month"])
    stored = spark.read.parquet(path)
    return stored.filter(
        (F.col("score_month") >= F.lit(scope.first_month)) & (F.col("score_month") <= F.lit(scope.last_month))
    ).select(
        F.col("score_month").cast("date").alias("score_month"), "leadid", "first_response_hours", "is_returning",
        "previous_leadids", "total_interactions", "lead_quality", "lead_total_score",
    )


def first_response_all_leads(leads: DataFrame, interactions: DataFrame, clamp: bool = False) -> DataFrame:
    """Business-hours first response of every lead (any product or month), over all interactions."""
    distinct = leads.select("leadid", "product", "date_entered").dropDuplicates(["leadid", "date_entered"])
    bridge = containment_bridge(interactions.select("customer_ids"), distinct.select("leadid"))
    entered = bridge.join(distinct.select("leadid", "date_entered"), "leadid")
    hits = (
        interactions.select("customer_ids", "date", "interaction").join(entered, "customer_ids")
        .filter(F.col("date") >= F.col("date_entered"))
        .groupBy("leadid", "date_entered")
        .agg(F.min(F.struct("date", F.col("interaction").isNull().alias("no_type"), "interaction")).alias("first"))
    )
    at = F.col("first.date")
    return distinct.join(hits, ["leadid", "date_entered"], "left").select(
        "leadid", "product", "date_entered", month_start("date_entered").alias("entry_month"),
        at.alias("first_interaction_at"), channel_of(F.col("first.interaction")).alias("entry_channel"),
        F.when(at.isNull(), F.lit(None).cast("double"))
        .otherwise(business_hours(F.col("date_entered"), at, clamp=clamp)).alias("first_response_hours"),
    )


def response_hours_history(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return first_response_all_leads(t.leads, t.interactions)


def calendar_responses(responses: DataFrame, calendar: DataFrame) -> DataFrame:
    """First responses in regular hours and under ``calendar``, and the SLA breaches that this lifts or adds."""
    timed = with_business_hours(responses, "date_entered", "first_interaction_at", "worked", calendar)
    regular, hours = F.col("regular_hours"), F.when(F.col("first_interaction_at").isNotNull(), F.col("worked"))
    change = F.when((regular > SLA_HOURS) & (hours <= SLA_HOURS), "lifted").when((regular <= SLA_HOURS) & (hours > SLA_HOURS), "added")
    return timed.select(
        "leadid", "date_entered", "first_interaction_at", "regular_hours", hours.alias("calendar_hours"), change.alias("breach_change"))


def calendar_response_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """First response of every lead in hours that respect holidays, short days and special openings."""
    responses = response_hours_history(spark, source_dir).withColumnRenamed("first_response_hours", "regular_hours")
    return calendar_responses(responses, Tables(spark, source_dir).work_calendar)
