"""Jobs that maintain the alias table by detecting and fixing missing or conflicting aliases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    upper,
    when,
)

from tallyhouse.functions.text import fold
from tallyhouse.operators.columns import union_with_source
from tallyhouse.operators.components import find_nearest_targets
from tallyhouse.operators.countries import CountryCodes
from tallyhouse.operators.rejects import accepted
from tallyhouse.operators.spelling import join_by_edit_distance
from tallyhouse.plans import datasets
from tallyhouse.plans.enrichment import CODED_DATASETS, country_name_usage
from tallyhouse.plans.views import GULF_STATES
from tallyhouse.sinks.loading import MATCHED, load_and_read
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.tables import Inputs
from tallyhouse.storage import materialize

_INCIDENTS = datasets.INCIDENTS.full_name
_COUNTRIES = datasets.COUNTRIES.full_name
_ALIASES = datasets.COUNTRY_ALIASES.full_name
# Incidents initially stored with a code go in a separate partition, which recoding never rewrites.
_CODING = "coding"
_SETTLED = "settled"
_OPEN = "open"


def _count_names(names: DataFrame) -> DataFrame:
    """Return (country, row_count) for a single-column DataFrame, excluding nulls."""
    return (
        names.toDF("country")
        .dropna()
        .groupBy("country")
        .agg(count("*").alias("row_count"))
    )


def unmatched_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source's country names that resolve to no code, with a row count and reason.

    The reason is 'no_code' if the matched country has no code, 'other_mode' if the spelling is known
    but not under the source's match mode (by name or by alias), and 'unknown' otherwise.
    """
    inputs = Inputs(spark, data_dir)
    name_or_alias = explode(array("name", "alias")).alias("country")
    known = inputs.codes.lookup.select(
        name_or_alias, lit(True).alias("known")
    ).distinct()
    reason = when(col(MATCHED), "no_code").when(col("known"), "other_mode")
    return (
        country_name_usage(inputs)
        .filter("country IS NOT NULL AND country_code IS NULL")
        .groupBy("source", "country", MATCHED)
        .agg(F.sum("row_count").alias("row_count"))
        .join(known, "country", "left")
        .select(
            "source",
            "country",
            "row_count",
            reason.otherwise("unknown").alias("reason"),
        )
    )


def mart_omissions(
    spark: SparkSession, data_dir: str, states: Sequence[str] = GULF_STATES
) -> DataFrame:
    """Count the rows for `states` that the marts exclude because of spelling variants.

    The marts filter on exact state names. This lists, for each source, the other spellings that
    the alias table maps to the same code.
    """
    inputs = Inputs(spark, data_dir)
    names = {"statistics": inputs["crime_stats"].select("country")}
    for source in ("incidents", "cubes", "feed"):
        names[source] = accepted(CODED_DATASETS[source].read(inputs)).select(
            CODED_DATASETS[source].country
        )
    name_counts = union_with_source(
        {source: _count_names(df) for source, df in names.items()}, "source"
    )
    other_names = inputs.codes.attach(
        name_counts.filter(~col("country").isin(*states)), "country"
    )
    state_codes = inputs.codes.spellings().toDF("state", "country_code")
    omitted = other_names.join(
        state_codes.filter(col("state").isin(*states)), "country_code"
    )
    return omitted.select("source", "state", "country", "row_count")


def alias_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ambiguous, orphaned and duplicate aliases, and count the incident rows each affects.

    An ambiguous alias maps to several codes, and matching uses the smallest (`chosen_code`). An
    orphaned alias references a name that is missing from the country dimension.
    """
    inputs = Inputs(spark, data_dir)
    aliases = inputs.codes.lookup.filter("alias IS NOT NULL").groupBy("alias")
    conflicts = aliases.agg(
        count("*").alias("lookup_rows"),
        count_distinct("iso3").alias("code_count"),
        count_if(col("id").isNull()).alias("orphan_rows"),
        F.min("iso3").alias("chosen_code"),
    ).filter("lookup_rows > 1 OR orphan_rows > 0")
    usage = _count_names(inputs["incidents"].select("country_txt")).toDF(
        "alias", "incident_rows"
    )
    problem = when(col("code_count") > 1, "ambiguous").when(
        col("orphan_rows") > 0, "orphan"
    )
    return conflicts.join(usage, "alias", "left").select(
        "alias",
        "lookup_rows",
        "code_count",
        "orphan_rows",
        problem.otherwise("repeated").alias("problem"),
        "chosen_code",
        coalesce("incident_rows", lit(0)).alias("incident_rows"),
    )


def supplied_code_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the codes supplied in the yearly statistics with those resolved from country names.

    Each pair's `verdict` is 'agree', 'case_only' or 'conflict'; it is 'missing' if no code was
    supplied and 'unresolved' if the name resolves to no code.
    """
    inputs = Inputs(spark, data_dir)
    pairs = inputs["crime_stats"].groupBy("country", "iso3_code").count()
    supplied = col("iso3_code")
    resolved = col("country_code")
    verdict = (
        when(resolved.isNull(), "unresolved")
        .when(supplied.isNull(), "missing")
        .when(supplied == resolved, "agree")
        .when(upper(supplied) == upper(resolved), "case_only")
        .otherwise("conflict")
    )
    return inputs.codes.attach(pairs, "country").select(
        "country",
        supplied,
        resolved,
        verdict.alias("verdict"),
        col("count").alias("row_count"),
    )


def alias_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each incident country name through transitive aliases to the nearest current country.

    Former names often map to another former name, which a direct lookup cannot resolve. A name
    whose chain hits a dead end or a cycle gets nulls.
    """
    inputs = Inputs(spark, data_dir)
    edges = inputs["country_aliases"].select("alias_name", "canonical_name")
    resolved = find_nearest_targets(edges, inputs.codes.dimension.select("name"))
    names = _count_names(inputs["incidents"].select("country_txt"))
    joined = names.join(
        resolved.toDF("country", "hops", "resolved_name"), "country", "left"
    )
    return inputs.codes.attach(joined, "resolved_name", by="name")


def find_nearest_aliases(
    inputs: Inputs, codes: CountryCodes, max_distance: int
) -> DataFrame:
    """Return each unknown name in the incidents and statistics with the closest alias that has a code."""
    source_names = (
        inputs["incidents"]
        .select("country_txt")
        .union(inputs["crime_stats"].select("country"))
    )
    known = codes.spellings().selectExpr(
        "spelling AS country", "country_code", "true AS known"
    )
    names = _count_names(source_names).join(known, "country", "full")
    names = materialize(names.withColumn("folded", fold(col("country"))), "names")
    unknown = names.filter("known IS NULL").select("country", "row_count", "folded")
    candidates = names.filter("country_code IS NOT NULL").selectExpr(
        "country AS suggested_alias",
        "country_code AS suggested_code",
        "folded AS candidate",
    )
    best_matches = (
        join_by_edit_distance(unknown, "folded", candidates, "candidate", max_distance)
        .groupBy("country")
        .agg(
            F.min(struct("distance", "suggested_alias", "suggested_code")).alias("best")
        )
    )
    return unknown.join(best_matches, "country", "left").select(
        "country",
        "row_count",
        "best.suggested_alias",
        "best.suggested_code",
        "best.distance",
    )


def alias_suggestions(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest the nearest known alias for each unknown country name, for manual review.

    The edit distance ignores case, accents and extra whitespace.
    """
    inputs = Inputs(spark, data_dir)
    return find_nearest_aliases(inputs, inputs.codes, max_distance)


def _with_new_aliases(codes: CountryCodes, suggestions: DataFrame) -> DataFrame:
    """Return the alias table with a row appended for each suggestion not already in it."""
    alias_keys = ["canonical_name", "alias_name"]
    join_condition = expr("suggested_alias = alias AND suggested_code = iso3")
    new_rows = suggestions.join(codes.lookup, join_condition).groupBy(
        col("country").alias("alias_name")
    )
    new_rows = new_rows.agg(F.min("name").alias("canonical_name")).select(*alias_keys)
    # A country's own name matches implicitly only while it has no aliases, so add a self-alias.
    first_aliases = new_rows.join(codes.aliases, "canonical_name", "left_anti")
    new_rows = new_rows.union(first_aliases.select("canonical_name", "canonical_name"))
    new_rows = new_rows.distinct().join(codes.aliases, alias_keys, "left_anti")
    if "id" in codes.aliases.columns:
        max_id = codes.aliases.agg(coalesce(F.max("id"), lit(0))).scalar()
        new_rows = new_rows.withColumn("id", max_id + 1 + monotonically_increasing_id())
    return codes.aliases.unionByName(new_rows)


def _write_partitioned_by_coding(warehouse: Warehouse, incidents: DataFrame) -> None:
    coding_status = when(col("country_code").isNull(), _OPEN).otherwise(_SETTLED)
    warehouse.replace(
        _INCIDENTS, incidents.withColumn(_CODING, coding_status), [_CODING], [_CODING]
    )


def accept_suggestions(warehouse: Warehouse, suggestions: DataFrame) -> None:
    """Add rows from `alias_suggestions` to the stored aliases and recode the stored incidents.

    Only missing codes are backfilled, using the full alias table. The operation is therefore
    idempotent, and a rerun recovers from a failure between the two table writes.
    """
    codes = CountryCodes(warehouse.read(_COUNTRIES), warehouse.read(_ALIASES))
    key = "id" if "id" in codes.aliases.columns else None
    merged = _with_new_aliases(codes, suggestions)
    codes = CountryCodes(
        codes.dimension, load_and_read(warehouse, datasets.COUNTRY_ALIASES, merged, key)
    )
    is_partitioned = warehouse.current(_INCIDENTS).partition_by == [_CODING]
    stored = warehouse.read(_INCIDENTS, [_OPEN] if is_partitioned else None)
    recoded = (
        codes.attach(
            stored.withColumnRenamed("country_code", "old_code"), "country_txt"
        )
        .withColumn("country_code", coalesce("old_code", "country_code"))
        .select(*stored.columns)
    )
    if is_partitioned:
        open_partition = recoded.withColumn(_CODING, lit(_OPEN))
        warehouse.replace_partitions(
            _INCIDENTS, open_partition, [_CODING], hidden=[_CODING]
        )
    else:
        _write_partitioned_by_coding(warehouse, recoded)


def alias_recode(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Accept spellings that differ from an alias only in case, accents or whitespace, then recode.

    Returns each stored country name with its row count and its old and new codes. If no warehouse
    is given, a scratch one is seeded with the coded incidents, country dimension and alias table.
    """
    inputs = Inputs(spark, data_dir)
    if warehouse is None:
        warehouse = Warehouse.scratch(spark)
        warehouse.replace(_COUNTRIES, inputs.codes.dimension)
        warehouse.replace(_ALIASES, inputs.codes.aliases)
        incidents = accepted(datasets.checked_incidents(inputs["incidents"]))
        _write_partitioned_by_coding(
            warehouse, inputs.codes.attach(incidents, "country_txt")
        )
    before = warehouse.read(_INCIDENTS).selectExpr(
        "country_txt", "country_code AS old_code"
    )
    codes = CountryCodes(warehouse.read(_COUNTRIES), warehouse.read(_ALIASES))
    accept_suggestions(warehouse, find_nearest_aliases(inputs, codes, max_distance=0))
    after = warehouse.read(_INCIDENTS).selectExpr(
        "country_txt", "country_code", "1 AS stored"
    )
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy(col("country_txt").alias("country"))
        .agg(
            count("stored").alias("row_count"),
            F.min("old_code").alias("old_code"),
            F.min("country_code").alias("new_code"),
        )
    )
