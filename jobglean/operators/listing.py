"""Extract job postings from paginated list responses and determine the next request for each list.

A *list* is a site's listing endpoint. Pagination starts at its first request and stops before a missing, unparseable
or empty page, or after a page that indicates no next page. Later pages are unreachable and are ignored.

Each response body is parsed once into a *page table* of arrays and pagination signals. All pagination logic uses only
the signals. Reachable pages are then joined back to the page table, so the arrays are never shuffled.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobglean.functions import json_values
from jobglean.operators.discovery import (
    CURSOR_BASED,
    OFFSET_BASED,
    PAGE_BASED,
    UNPAGED,
    evaluate_probes,
    site_entries,
)
from jobglean.operators.normalization import FIELD_ALIASES, extract_field_value
from jobglean.operators.partitioning import NUM_SALTS
from jobglean.schemas import CAPTURES_SCHEMA, SITE_LINES_SCHEMA
from jobglean.sources.buckets import compute_num_buckets, read_bucketed, write_bucketed
from jobglean.sources.folders import (
    new_temp_path,
    source_bytes,
    stored,
    ensure_checkpoint_dir,
)

# Candidate JSON keys for the postings array and the next-page cursor, in priority order.
ARRAY_KEYS = [
    "jobs",
    "requisitions",
    "positions",
    "results",
    "items",
    "data",
    "postings",
    "jobListings",
    "job_listings",
]
CURSOR_KEYS = ["nextCursor", "next_cursor", "cursor", "continuationToken"]

PAGE_SIZE = 50
# Each pointer-jumping pass grows the ranked prefix of every unfinished cursor chain by this factor.
_JUMPS_PER_PASS = 8
# Lists with page numbers are split into blocks of this many pages, which are processed independently.
_PAGES_PER_BLOCK = 1024
# The page table is bucketed by chunks of this many consecutive pages, in task read order.
_PAGES_PER_CHUNK = 512

ENDPOINT_COLUMNS = ["site_url", "method", "url"]
LIST_COLUMNS = [*ENDPOINT_COLUMNS, "pagination_type"]
_REQUEST_COLUMNS = [*LIST_COLUMNS, "page_no", "page_cursor"]
_SIGNAL_COLUMNS = [
    "capture_id",
    "answered",
    "readable",
    "known_key",
    "array_lengths",
    "has_more",
    "next_cursor",
]


# ---------------------------------------------------------------------------------------------------------------------
# Page parsing and pagination signals
# ---------------------------------------------------------------------------------------------------------------------


def _has_more(page: Column) -> Column:
    """Return whether a page-based list continues. The first signal present applies, even if null; defaults to true."""
    page_param = F.col("params")["page"]
    page_no = F.when(page_param.rlike(r"\A[+-]?\d+\z"), page_param.try_cast("double"))

    def has_remaining_pages(total: Column) -> Column:
        is_number_or_digits = (json_values.type_name(total) == "number") | total.rlike(
            r"\A \d+\z"
        )
        return (
            is_number_or_digits
            & (page_no < json_values.as_text(total).try_cast("double"))
        ).eqNullSafe(True)

    return (
        F.when(
            F.map_contains_key(page, "hasMore"), json_values.is_truthy(page["hasMore"])
        )
        .when(
            F.map_contains_key(page, "has_more"),
            json_values.is_truthy(page["has_more"]),
        )
        .when(F.map_contains_key(page, "nextPage"), page["nextPage"].isNotNull())
        .when(
            F.map_contains_key(page, "totalPages"),
            has_remaining_pages(page["totalPages"]),
        )
        .when(
            F.map_contains_key(page, "total_pages"),
            has_remaining_pages(page["total_pages"]),
        )
        .otherwise(True)
    )


def _parse_pagination_signals(captures: DataFrame) -> DataFrame:
    """Parse list captures, adding ``answered``, ``readable``, ``has_more``, ``next_cursor`` and candidate arrays.

    ``known_key`` is the first of ``ARRAY_KEYS`` whose value is an array, even an empty one. ``arrays`` contains that
    array, falling back to all arrays whose first element is an object. ``array_lengths`` contains their lengths.
    """
    page = F.col("page")
    known_key = F.col("known_key")
    candidate_arrays = F.map_filter(
        page, lambda key, value: F.coalesce(key == known_key, value.startswith("[{"))
    )
    return (
        captures.filter(F.col("kind") == "list")
        .withColumn("answered", F.col("status").between(200, 299).eqNullSafe(True))
        .withColumn(
            "page",
            F.explode_outer(
                F.when(F.col("answered"), json_values.parse_object(F.col("body")))
            ),
        )
        .withColumn(
            "known_key",
            F.get(
                F.filter(F.lit(ARRAY_KEYS), lambda key: page[key].startswith("[")), 0
            ),
        )
        .withColumns(
            {
                "readable": page.isNotNull(),
                "arrays": candidate_arrays,
                "array_lengths": F.transform_values(
                    candidate_arrays, lambda _, value: F.json_array_length(value)
                ),
                "has_more": _has_more(page),
                "next_cursor": json_values.first_truthy_text(page, CURSOR_KEYS),
            }
        )
    )


def extract_probe_schema_keys(captures: DataFrame) -> DataFrame:
    """Return ``schema_keys`` per endpoint: the top-level keys of its first 2xx probe response, if it is a JSON object.

    The result is rebalanced so that adaptive query execution (AQE) can split skewed partitions when the pages of a
    very long list are joined to it.
    """
    return (
        captures.filter((F.col("kind") == "probe") & F.col("status").between(200, 299))
        .withColumn("page", F.explode_outer(json_values.parse_object(F.col("body"))))
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(
            F.min_by(F.map_keys("page"), F.struct("seq", "capture_id")).alias(
                "schema_keys"
            )
        )
        .hint("rebalance")
    )


def _select_array_key(pages: DataFrame) -> DataFrame:
    """Add ``array_key`` and ``item_count`` to page signals already joined to their endpoint's ``schema_keys``.

    If a page has no ``known_key``, fall back to the first schema key whose value is an array of objects.
    """
    lengths = F.col("array_lengths")
    fallback_key = F.get(
        F.filter("schema_keys", lambda key: lengths[key].isNotNull()), 0
    )
    with_array_key = pages.withColumn(
        "array_key", F.coalesce("known_key", fallback_key)
    )
    return with_array_key.withColumn(
        "item_count", F.coalesce(lengths[F.col("array_key")], F.lit(0))
    )


class PageTable(NamedTuple):
    """A bucketed table of parsed list pages (``rows``) and its bucket count (``buckets``)."""

    rows: DataFrame
    buckets: int


def _page_chunk_id() -> Column:
    return F.call_function("div", F.col("page_id"), F.lit(_PAGES_PER_CHUNK)).alias(
        "run"
    )


def _build_page_table(signals: DataFrame) -> PageTable:
    """Materialize signals with ``arrays`` split into elements and the 1-based positions of non-objects in ``skipped``.

    Every row gets a ``page_id`` that is unique even across duplicate captures. The table is bucketed by chunks of these
    IDs (the ``run`` column), so a task writes one file per chunk. Bucketing by capture would require a shuffle, or one
    file per task and bucket. Each bucket is read by a single task, so the bucket count scales with the input size.
    """
    spark = signals.sparkSession
    arrays = F.col("arrays")

    def get_non_object_positions(_: Column, items: Column) -> Column:
        return F.array_compact(
            F.transform(
                items,
                lambda item, i: F.when(item.startswith("{"), None).otherwise(i + 1),
            )
        )

    table = (
        signals.drop("kind", "params", "status", "content_type", "body", "page")
        .withColumn(
            "arrays",
            F.transform_values(
                arrays, lambda _, value: json_values.get_elements(value)
            ),
        )
        .withColumns(
            {
                "array_lengths": F.transform_values(
                    arrays, lambda _, items: F.size(items)
                ),
                "skipped": F.transform_values(arrays, get_non_object_positions),
                "page_id": F.monotonically_increasing_id(),
            }
        )
        .select("*", _page_chunk_id())
    )
    path = new_temp_path(spark, "pages")
    num_buckets = compute_num_buckets(spark, source_bytes(signals))
    write_bucketed(table, path, "run", num_buckets)
    schema = ", ".join(f"{name} {dtype}" for name, dtype in table.dtypes)
    return PageTable(
        read_bucketed(spark, [path], schema, "run", num_buckets), num_buckets
    )


def with_items(pages: DataFrame, page_table: PageTable) -> DataFrame:
    """Add ``fetched_at`` and ``items`` (the array at ``array_key``) to ``pages``, which must be unique by ``page_id``.

    Pages are grouped by chunk and joined to the page table on its bucket key to avoid shuffling the arrays.
    """
    pages_by_chunk = (
        pages.select(_page_chunk_id(), F.struct("*").alias("page"))
        .repartition(page_table.buckets, "run")
        .groupBy("run")
        .agg(F.collect_list("page").alias("pages"))
        .withColumn("page_ids", F.col("pages.page_id"))
    )
    position = F.array_position("page_ids", F.col("page_id")).cast("int")
    return (
        page_table.rows.join(pages_by_chunk.hint("merge"), "run")
        .filter(position > 0)
        .select(F.get("pages", position - 1).alias("page"), "fetched_at", "arrays")
        .select(
            "page.*",
            "fetched_at",
            F.col("arrays")[F.col("page.array_key")].alias("items"),
        )
    )


def explode_page_items(pages: DataFrame, page_table: PageTable) -> DataFrame:
    """Explode pages into one row per JSON object (``item``). ``item_no`` is 1-based and also counts non-objects."""
    return (
        with_items(pages, page_table)
        .select(
            *pages.columns, "fetched_at", F.posexplode("items").alias("item_no", "item")
        )
        .filter(F.col("item").startswith("{"))
        .withColumn("item_no", F.col("item_no") + 1)
    )


def list_page_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item count and pagination signals of each parseable list response."""
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    return (
        _parse_pagination_signals(captures)
        .filter(F.col("readable"))
        .join(extract_probe_schema_keys(captures), ENDPOINT_COLUMNS, "left")
        .transform(_select_array_key)
        .select("capture_id", "item_count", "has_more", "next_cursor")
        .distinct()
    )


def list_page_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per posting in every list response, including pages that pagination does not reach."""
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    page_table = _build_page_table(_parse_pagination_signals(captures))
    non_empty_pages = (
        page_table.rows.join(
            extract_probe_schema_keys(captures), ENDPOINT_COLUMNS, "left"
        )
        .transform(_select_array_key)
        .filter(F.col("item_count") > 0)
        .groupBy("capture_id", "array_key")
        .agg(F.min("page_id").alias("page_id"))
    )
    item, posting = F.col("item"), F.col("posting")
    return (
        explode_page_items(non_empty_pages, page_table)
        .withColumn(
            "posting",
            json_values.get_members(
                item, FIELD_ALIASES["job_id"] + FIELD_ALIASES["title"]
            ),
        )
        .select(
            "capture_id",
            "item_no",
            "array_key",
            extract_field_value(posting, "job_id").alias("job_id"),
            extract_field_value(posting, "title").alias("title"),
            json_values.as_json(item).alias("job_json"),
        )
    )


def repeated_list_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that duplicate an earlier page of the same list, which could make a crawler loop indefinitely."""
    ensure_checkpoint_dir(spark)
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    sorted_params = F.coalesce(F.sort_array(F.map_entries("params")), F.array())
    response = F.struct(
        "seq",
        "capture_id",
        "known_key",
        "array_lengths",
        F.sha2("body", 256).alias("digest"),
    )
    non_empty_responses = (
        _parse_pagination_signals(captures)
        .filter(F.col("answered"))
        .groupBy(*ENDPOINT_COLUMNS, sorted_params)
        .agg(F.min_by(response, F.struct("seq", "capture_id")).alias("answer"))
        .select(*ENDPOINT_COLUMNS, "answer.*")
        .join(extract_probe_schema_keys(captures), ENDPOINT_COLUMNS, "left")
        .transform(_select_array_key)
        .filter(F.col("item_count") > 0)
        .select(
            *ENDPOINT_COLUMNS,
            "digest",
            "seq",
            "capture_id",
            F.pmod(F.hash("capture_id"), NUM_SALTS).alias("salt"),
        )
        .checkpoint()
    )
    dedup_keys = [*ENDPOINT_COLUMNS, "digest"]
    first_captures = (
        non_empty_responses.groupBy(*dedup_keys, "salt")
        .agg(F.min(F.struct("seq", "capture_id")).alias("earliest"))
        .withColumn(
            "first_capture_id",
            F.min("earliest").over(Window.partitionBy(*dedup_keys))["capture_id"],
        )
    )
    return (
        non_empty_responses.join(first_captures, [*dedup_keys, "salt"])
        .filter(F.col("capture_id") != F.col("first_capture_id"))
        .select("capture_id", "site_url", "url", "first_capture_id")
    )


# ---------------------------------------------------------------------------------------------------------------------
# Page reachability
# ---------------------------------------------------------------------------------------------------------------------


def _filter_pagination_requests(captures: DataFrame) -> DataFrame:
    """Keep list captures with valid pagination params, adding ``pagination_type``, ``page_no`` and ``page_cursor``."""
    params = F.col("params")
    type_col = F.col("pagination_type")
    page = params["page"].try_cast("int")
    offset = params["offset"].try_cast("bigint")
    has_size = params["pageSize"] == str(PAGE_SIZE)
    has_limit = params["limit"] == str(PAGE_SIZE)
    has_page = (params["page"] == page.cast("string")) & (page > 0)
    has_offset = (
        (params["offset"] == offset.cast("string"))
        & (offset >= 0)
        & (offset % PAGE_SIZE == 0)
    )
    pagination_type = (
        F.when(params.isNull() | (F.size(params) == 0), UNPAGED)
        .when((F.size(params) == 1) & has_size, CURSOR_BASED)
        .when(F.size(params) != 2, None)
        .when(has_size & params["cursor"].isNotNull(), CURSOR_BASED)
        .when(has_size & has_page, PAGE_BASED)
        .when(has_limit & has_offset, OFFSET_BASED)
    )
    page_no = (
        F.when(type_col == UNPAGED, 1)
        .when(type_col == PAGE_BASED, page)
        .when(type_col == OFFSET_BASED, F.floor(offset / PAGE_SIZE) + 1)
    )
    return (
        captures.filter(F.col("kind") == "list")
        .withColumn("pagination_type", pagination_type)
        .filter(type_col.isNotNull())
        .withColumns({"page_no": page_no, "page_cursor": params["cursor"]})
    )


def _select_list_responses(signals: DataFrame, *columns: str) -> DataFrame:
    """Return the signals and extra ``columns`` of each request's first successful response, else its first failure."""
    sort_key = F.struct(~F.col("answered"), "seq", "capture_id")
    response = F.min_by(F.struct(*_SIGNAL_COLUMNS, *columns), sort_key).alias("answer")
    return (
        signals.groupBy(*_REQUEST_COLUMNS)
        .agg(response)
        .select(*_REQUEST_COLUMNS, "answer.*")
    )


def _with_continuation_flag(answers: DataFrame) -> DataFrame:
    """Add ``array_key``, ``item_count`` and ``continues`` (whether a next page is expected) to each response.

    The result is materialized because pagination reads it several times.
    """
    pagination_type = F.col("pagination_type")
    has_next_page = (
        F.when(pagination_type == PAGE_BASED, F.col("has_more"))
        .when(pagination_type == OFFSET_BASED, F.col("item_count") >= PAGE_SIZE)
        .when(pagination_type == CURSOR_BASED, F.col("next_cursor").isNotNull())
        .otherwise(False)
    )
    flagged = _select_array_key(answers).withColumn("continues", has_next_page)
    flagged = flagged.drop("schema_keys", "known_key", "array_lengths", "has_more")
    return stored(flagged, new_temp_path(answers.sparkSession, "answers"))


def _get_non_empty_pages(captures: DataFrame, pagination_type: str) -> DataFrame:
    """Return the non-empty pages of all captured lists with the given pagination type."""
    requests = _filter_pagination_requests(captures).filter(
        F.col("pagination_type") == pagination_type
    )
    responses = _select_list_responses(_parse_pagination_signals(requests)).join(
        extract_probe_schema_keys(captures), ENDPOINT_COLUMNS, "left"
    )
    return _with_continuation_flag(responses).filter(F.col("item_count") > 0)


def _filter_consecutive_pages(pages: DataFrame) -> DataFrame:
    """Keep consecutive pages from page 1, stopping at the first gap or after a page that indicates no next page.

    The first break is computed per block, so the window over the whole list only processes one row per block.
    """
    page_no = F.col("page_no")
    current_page = F.struct(
        page_no, F.lit(True).alias("present"), (page_no == 1).alias("announced")
    )
    next_page = F.struct(
        (page_no + 1).alias("page_no"),
        F.lit(False).alias("present"),
        F.col("continues").alias("announced"),
    )
    block = F.floor(page_no / _PAGES_PER_BLOCK)
    breaks = (
        pages.select(*LIST_COLUMNS, F.inline(F.array(current_page, next_page)))
        .groupBy(*LIST_COLUMNS, "page_no")
        .agg((F.bool_or("present") & F.bool_or("announced")).alias("linked"))
        .groupBy(*LIST_COLUMNS, block.alias("block"))
        .agg(F.min(F.when(~F.col("linked"), page_no)).alias("break_in_block"))
        .withColumn(
            "first_break",
            F.min("break_in_block").over(Window.partitionBy(*LIST_COLUMNS)),
        )
    )
    return (
        pages.withColumn("block", block)
        .join(breaks, [*LIST_COLUMNS, "block"])
        .filter(page_no < F.col("first_break"))
        .withColumn("page_no", page_no.cast("int"))
        .select(*pages.columns)
    )


def _run_pointer_jumping_pass(nodes: DataFrame, stride: int) -> DataFrame:
    """Run one pointer-jumping pass, given positions known up to ``stride`` and successors ``stride`` hops ahead."""
    position = F.col("position")
    successor = F.col("successor")
    jumps = F.col("jumps")
    targets = nodes.select(F.col("node").alias("target"), successor.alias("beyond"))
    # Join nodes without a successor to themselves, since null join keys would all land in one partition.
    join_condition = F.coalesce(successor, "node") == F.col("target")
    visited_nodes = F.array_append("stops", successor).alias("stops")
    next_successor = F.when(successor.isNotNull(), F.col("beyond")).alias("successor")
    paths = nodes.withColumn("stops", F.array("node"))
    for _ in range(_JUMPS_PER_PASS - 1):
        paths = paths.join(targets, join_condition, "left").select(
            "path", "node", position, visited_nodes, next_successor
        )
    return (
        paths.select(
            "path", position, successor, F.posexplode("stops").alias("jumps", "node")
        )
        .filter((jumps == 0) | (position.isNotNull() & F.col("node").isNotNull()))
        .groupBy("path", "node")
        .agg(
            F.max(F.when(jumps == 0, successor)).alias("successor"),
            F.min(position + jumps.cast("bigint") * stride).alias("position"),
        )
    )


def compute_path_positions(links: DataFrame) -> DataFrame:
    """Return ``(node, position)`` for every node reachable from a head node, which has position 1.

    ``links`` has one row per node: ``(path, node, successor, is_head)``. A successor must be on the same ``path``, and
    a path ends before it would revisit a node. Each pass grows the ranked prefix eightfold, so a million nodes take
    seven passes. All nodes of a finished path are excluded from later passes.

    Each pass is materialized as a table. A checkpoint would inherit its plan's size estimate, which the self-joins
    raise to a power on every pass, until computing the estimate takes longer than the pass itself.
    """
    position = F.col("position")
    passes_dir = new_temp_path(links.sparkSession, "paths")
    nodes = links.select(
        "path",
        "node",
        "successor",
        F.when(F.col("is_head"), 1).cast("bigint").alias("position"),
    )
    ranked_segments, prev_stride, stride = [], 0, 1
    while True:
        nodes = stored(nodes, f"{passes_dir}/{stride}")
        ranked_segments.append(
            nodes.filter(position > prev_stride).select("node", "position")
        )
        is_single_node_path = (position == 1) & F.col("successor").isNull()
        active_paths = nodes.filter((position == stride) & ~is_single_node_path).select(
            "path"
        )
        if active_paths.isEmpty():
            return reduce(DataFrame.unionByName, ranked_segments)
        nodes = _run_pointer_jumping_pass(
            nodes.join(active_paths, "path", "left_semi"), stride
        )
        prev_stride = stride
        stride = stride * _JUMPS_PER_PASS


def _follow_cursors(pages: DataFrame) -> DataFrame:
    """Keep the pages reachable by following cursors and number them in cursor order, regardless of fetch order."""
    targets = pages.select(*LIST_COLUMNS, "page_cursor", "capture_id").toDF(
        *LIST_COLUMNS, "next_cursor", "successor"
    )
    links = pages.join(targets, [*LIST_COLUMNS, "next_cursor"], "left").select(
        F.xxhash64(*LIST_COLUMNS).alias("path"),
        F.col("capture_id").alias("node"),
        "successor",
        F.col("page_cursor").isNull().alias("is_head"),
    )
    reachable_pages = pages.join(
        compute_path_positions(links).withColumnRenamed("node", "capture_id"),
        "capture_id",
    )
    return reachable_pages.withColumn("page_no", F.col("position").cast("int")).select(
        *pages.columns
    )


def page_number_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reachable pages of every captured list that uses page-number pagination."""
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    pages = _get_non_empty_pages(captures, PAGE_BASED)
    return _filter_consecutive_pages(pages).select(
        *ENDPOINT_COLUMNS, "page_no", "capture_id", "item_count"
    )


def offset_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reachable pages of every captured list that uses offset/limit pagination."""
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    pages = _get_non_empty_pages(captures, OFFSET_BASED)
    return _filter_consecutive_pages(pages).select(
        *ENDPOINT_COLUMNS, "page_no", "capture_id", "item_count"
    )


def cursor_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages reachable by following cursor tokens to any depth, stopping at cycles."""
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    pages = _get_non_empty_pages(captures, CURSOR_BASED)
    return _follow_cursors(pages).select(
        *ENDPOINT_COLUMNS, "page_no", "page_cursor", "capture_id", "item_count"
    )


# ---------------------------------------------------------------------------------------------------------------------
# Pagination of detected endpoints
# ---------------------------------------------------------------------------------------------------------------------


class PaginationResult(NamedTuple):
    """The reachable ``pages``, the responses to all requests for their lists (``answers``), and the page table."""

    pages: DataFrame
    answers: DataFrame
    page_table: PageTable

    def items(self, *columns: str) -> DataFrame:
        """Apply ``explode_page_items`` to the reachable pages, keeping the given page ``columns``."""
        return explode_page_items(
            self.pages.select("page_id", "array_key", *columns), self.page_table
        )


def parse_list_pages(captures: DataFrame) -> PageTable:
    """Build the page table for all valid pagination requests. It can be reused across ``walk_lists`` calls."""
    return _build_page_table(
        _parse_pagination_signals(_filter_pagination_requests(captures))
    )


def walk_lists(
    endpoints: DataFrame,
    captures: DataFrame,
    *columns: str,
    page_table: PageTable | None = None,
) -> PaginationResult:
    """Traverse each endpoint's pages according to its ``pagination_type``, adding the given endpoint ``columns``.

    Pass a ``page_table`` that already contains the endpoints' captures to avoid parsing them again.
    """
    page_table = page_table or parse_list_pages(captures)
    lists = endpoints.select(*LIST_COLUMNS, "schema_keys", *columns)
    responses = _with_continuation_flag(
        _select_list_responses(page_table.rows, "page_id", "skipped").join(
            lists, LIST_COLUMNS
        )
    )
    non_empty = responses.filter(F.col("item_count") > 0)
    is_cursor_based = F.col("pagination_type") == CURSOR_BASED
    pages = _filter_consecutive_pages(non_empty.filter(~is_cursor_based)).unionByName(
        _follow_cursors(non_empty.filter(is_cursor_based))
    )
    return PaginationResult(
        stored(pages, new_temp_path(captures.sparkSession, "walk")),
        responses,
        page_table,
    )


def collect_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw postings from each site's detected endpoint, with their page and item numbers."""
    lines = spark.read.schema(SITE_LINES_SCHEMA).parquet(
        f"{data_dir}/site_lines.parquet"
    )
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    endpoints = evaluate_probes(
        site_entries(lines).filter(F.col("is_address")), captures
    ).filter(F.col("chosen"))
    return (
        walk_lists(endpoints, captures)
        .items("site_url", "page_no", "capture_id")
        .withColumn(
            "posting", json_values.get_members(F.col("item"), FIELD_ALIASES["job_id"])
        )
        .withColumn("job_id", extract_field_value(F.col("posting"), "job_id"))
        .withColumn("job_json", json_values.as_json(F.col("item")))
        .select(
            "site_url",
            "page_no",
            "item_no",
            "capture_id",
            "fetched_at",
            "job_id",
            "job_json",
        )
    )


def list_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's collected posting count with the total declared by its probe to detect truncated lists."""
    ensure_checkpoint_dir(spark)
    lines = spark.read.schema(SITE_LINES_SCHEMA).parquet(
        f"{data_dir}/site_lines.parquet"
    )
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    probe_results = evaluate_probes(
        site_entries(lines).filter(F.col("is_address")),
        captures,
        extras=["declared_total"],
    )
    endpoints = probe_results.filter(F.col("chosen")).checkpoint()

    num_objects = F.col("item_count") - F.size(F.col("skipped")[F.col("array_key")])
    totals = (
        walk_lists(endpoints, captures)
        .pages.groupBy("site_url")
        .agg(F.sum(num_objects).alias("collected"))
    )
    collected = F.col("collected")
    declared = F.col("declared")
    return (
        endpoints.join(totals, "site_url", "left")
        .fillna({"collected": 0})
        .select(
            "site_url",
            "pagination_type",
            collected,
            F.col("declared_total").alias("declared"),
        )
        .withColumn(
            "missing", F.when(declared <= collected, 0).otherwise(declared - collected)
        )
    )


def _request_key() -> Column:
    """Build the key that identifies a request within a list: the cursor if cursor-based, otherwise the page number."""
    page_no = F.when(F.col("pagination_type") != CURSOR_BASED, F.col("page_no"))
    return F.struct(page_no.alias("page_no"), "page_cursor").alias("request")


def _find_resume_points(endpoints: DataFrame, reachable_pages: DataFrame) -> DataFrame:
    """Return the next ``page_no`` and ``request`` for each site, excluding sites whose last page ended the list."""
    last_page = F.max(F.struct("page_no", "continues", "next_cursor")).alias("last")
    return (
        endpoints.select(*LIST_COLUMNS)
        .join(reachable_pages.groupBy("site_url").agg(last_page), "site_url", "left")
        .filter(F.col("last").isNull() | F.col("last.continues"))
        .withColumn("page_no", F.coalesce("last.page_no", F.lit(0)).cast("bigint") + 1)
        .withColumn(
            "page_cursor",
            F.when(F.col("pagination_type") == CURSOR_BASED, F.col("last.next_cursor")),
        )
        .select(*_REQUEST_COLUMNS, _request_key())
    )


def find_truncated_lists(
    endpoints: DataFrame, pagination: PaginationResult
) -> DataFrame:
    """Return ``(site_url, page_no, reason, capture_id)`` for lists that stopped at a page expected to have postings.

    An empty array after the first page is a common end-of-list marker and is not reported.
    """
    is_success = F.col("answered")
    reason = (
        F.when(is_success.isNull(), "not_fetched")
        .when(~is_success, "fetch_failed")
        .when(F.col("item_count") > 0, "cursor_loop")
        .when(~F.col("readable"), "unreadable_page")
        .when(F.col("array_key").isNull(), "no_array")
        .when(F.col("page_no") == 1, "empty_list")
    )
    responses = pagination.answers.select(
        *LIST_COLUMNS,
        _request_key(),
        "capture_id",
        is_success,
        "readable",
        "array_key",
        "item_count",
    )
    return (
        _find_resume_points(endpoints, pagination.pages)
        .join(responses, [*LIST_COLUMNS, "request"], "left")
        .withColumns(
            {"reason": reason, "capture_id": F.when(is_success, F.col("capture_id"))}
        )
        .filter(F.col("reason").isNotNull())
        .select("site_url", F.col("page_no").cast("int"), "reason", "capture_id")
    )


def get_next_list_requests(
    endpoints: DataFrame, reachable_pages: DataFrame, captures: DataFrame
) -> DataFrame:
    """Return each site's next request, if pagination stopped only because it has no successful response yet."""
    pagination_type = F.col("pagination_type")
    page_no = F.col("page_no")
    attempts = (
        _filter_pagination_requests(captures)
        .groupBy(*LIST_COLUMNS, _request_key())
        .agg(
            F.count_distinct("capture_id").alias("attempts"),
            F.count_if(F.col("status").between(200, 299)).alias("answers"),
        )
    )
    return (
        _find_resume_points(endpoints, reachable_pages)
        .join(attempts, [*LIST_COLUMNS, "request"], "left")
        .fillna({"attempts": 0, "answers": 0})
        .filter(F.col("answers") == 0)
        .select(
            "site_url",
            "method",
            F.col("url").alias("endpoint"),
            "pagination_type",
            F.when(pagination_type == PAGE_BASED, page_no.cast("int")).alias(
                "next_page"
            ),
            F.when(pagination_type == OFFSET_BASED, (page_no - 1) * PAGE_SIZE).alias(
                "next_offset"
            ),
            F.col("page_cursor").alias("next_cursor"),
            F.when(pagination_type != UNPAGED, PAGE_SIZE).alias("page_size"),
            F.col("attempts").alias("failed_attempts"),
        )
    )


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next list request for each site with an incomplete list, so that the crawl can resume."""
    ensure_checkpoint_dir(spark)
    lines = spark.read.schema(SITE_LINES_SCHEMA).parquet(
        f"{data_dir}/site_lines.parquet"
    )
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    probe_results = evaluate_probes(
        site_entries(lines).filter(F.col("is_address")), captures
    )
    endpoints = probe_results.filter(F.col("chosen")).checkpoint()
    return get_next_list_requests(
        endpoints, walk_lists(endpoints, captures).pages, captures
    )
