"""Entry points for station lists and the station table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from railtide.operators import station_lists, station_merge, station_replay
from railtide.operators.constraints import filter_accepted, validate_station_records
from railtide.operators.station_identity import find_identity_groups
from railtide.sources.schemas import TABLE_SCHEMAS
from railtide.sources.store import Store
from railtide.sources.tables import Tables, read_current, read_table, ensure_parallelism
from railtide.sources.workspace import materialize

SEARCH_PATTERNS = ("köln", "^harnsel[ -]", "(feld|mühle)$", "p&r", "abzw .*au[)]")


def station_download(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    force_refresh: bool = False,
) -> DataFrame:
    """Build the live station list from the lookup API responses and save it as CSV.

    The JSON API takes precedence over the XML API, known incorrect names are corrected, and stations without a
    usable response get a placeholder. An existing list in ``output`` is reused unless ``force_refresh`` is set.
    """
    store = Store(spark, output)
    if force_refresh or "stations_live" not in store:
        stations = read_table(spark, tables, "stations")
        name_fixes = read_table(spark, tables, "name_fixes")
        replies = ensure_parallelism(read_table(spark, tables, "station_replies"))
        store.publish(
            "stations_live",
            station_lists.build_live_station_list(stations, replies, name_fixes),
            "csv",
        )
    return store.read("stations_live")


def station_info(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each stored station's details from its latest XML response, falling back to the station table."""
    replies = ensure_parallelism(read_table(spark, tables, "station_replies"))
    return station_lists.describe_stations(
        read_table(spark, tables, "stations"), replies
    )


def station_search(
    spark: SparkSession, tables: Tables, patterns: Sequence[str] = SEARCH_PATTERNS
) -> DataFrame:
    """Search station records by name using case-insensitive regular expressions."""
    return station_lists.search_records(
        read_table(spark, tables, "station_records"), patterns
    )


def station_lookup(spark: SparkSession, tables: Tables) -> DataFrame:
    """Resolve each request's station to the first station record with an exact name match."""
    requests = read_table(spark, tables, "journey_requests")
    records = read_table(spark, tables, "station_records")
    return station_lists.resolve_requests(
        requests, records, "record_id", station_merge.ATTRIBUTES
    )


def downloaded_station_lookup(
    spark: SparkSession, tables: Tables, station_list: str | None = None
) -> DataFrame:
    """Resolve each request's station against the downloaded, corrected station list.

    ``station_list`` is the output directory of ``station_download``. The list is built and saved there if missing.
    """
    requests = read_table(spark, tables, "journey_requests")
    live_stations = station_download(spark, tables, station_list)
    detail_columns = ("source", "api_id", *station_merge.ATTRIBUTES, "corrected")
    return station_lists.resolve_requests(
        requests, live_stations, "station_id", detail_columns
    )


def station_constraint_check(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Split station records into valid and rejected sets by the table's length, range and uniqueness constraints."""
    validated = materialize(
        validate_station_records(read_table(spark, tables, "station_records"))
    )
    with Store(spark, output).update() as update:
        valid = update.replace("station_records", validated.filter("valid"))
        rejected = update.replace("rejected_records", validated.filter("NOT valid"))
    return valid.unionByName(rejected).select("record_id", "valid", "reasons")


def station_identity_groups(spark: SparkSession, tables: Tables) -> DataFrame:
    """Group records connected by shared names or EVA numbers to find stations that a merge would conflate."""
    return find_identity_groups(read_table(spark, tables, "station_records"))


def station_upsert(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Upsert station records into the station table by name or EVA number; nulls never overwrite existing values.

    The first run starts from the ``stations`` input, later runs from the table in ``output``. The table, the
    rejected records and the ids of all processed records are committed atomically, so restarts are idempotent.
    The result reports the action the latest upsert took for each station.
    """
    store = Store(spark, output)
    new_records = store.unseen(
        read_table(spark, tables, "station_records"), "handled_records", ["record_id"]
    )
    if "handled_records" not in store or not new_records.isEmpty():
        stations = read_current(store, tables, "stations")
        resolved = materialize(
            station_merge.resolve_record_targets(new_records, stations)
        )
        claims = materialize(station_merge.aggregate_claims(filter_accepted(resolved)))
        merged = materialize(
            station_merge.apply_claims(
                stations, station_merge.get_granted_claims(claims)
            )
        )
        eva_conflicts = station_merge.get_eva_conflict_records(
            station_merge.get_new_eva_records(resolved), claims
        )
        with store.update() as update:
            update.replace("stations", station_merge.fill_missing_ids(merged))
            update.append(
                "rejected_records",
                station_merge.get_rejected_records(resolved).unionByName(eva_conflicts),
            )
            update.append("handled_records", resolved.select("record_id"))
    return store.read("stations").select(*station_merge.REPORT_COLUMNS)


def station_upsert_replay(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Apply station records sequentially in listing order, save the final table, and report each step."""
    stations = read_table(spark, tables, "stations")
    outcomes = materialize(
        station_replay.resolve_record_outcomes(
            stations, read_table(spark, tables, "station_records")
        )
    )
    claims = station_merge.aggregate_claims(
        station_replay.get_applied_records(outcomes)
    )
    merged = station_merge.fill_missing_ids(
        materialize(station_merge.apply_claims(stations, claims))
    )
    Store(spark, output).publish("stations", merged.select(*TABLE_SCHEMAS["stations"]))
    return station_replay.build_replay_report(stations, outcomes)
