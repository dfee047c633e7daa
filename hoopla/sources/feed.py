"""Landed season-feed pages: triage, choice of the counting fetch, record flattening.

Each landed fetch is one row with its HTTP status, error text and raw body.
Bodies are parsed once with ``try_parse_json`` into Spark's VARIANT type;
malformed bodies become NULL instead of failing the job, and record fields
are read by path with typed, non-failing casts.  A fetch's records stay in
the task that parsed its body, so flattening never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GOOD, EMPTY, MALFORMED, FAILED = "good", "empty", "malformed", "failed"
OUTCOMES = [GOOD, EMPTY, MALFORMED, FAILED]

# Feed field name → (column, type); nested objects use dotted paths.
RECORD_FIELDS = [
    ("playerId", "player_id", "string"),
    ("playerName", "player_name", "string"),
    ("team", "team", "string"),
    ("bio.age", "age", "int"),
    ("bio.position", "position", "string"),
    ("games", "games", "bigint"),
    ("minutesPg", "minutes_pg", "double"),
    ("points", "points", "bigint"),
    ("twoFg", "two_made", "bigint"),
    ("twoAttempts", "two_attempts", "bigint"),
    ("threeFg", "three_made", "bigint"),
    ("threeAttempts", "three_attempts", "bigint"),
    ("ft", "ft_made", "bigint"),
    ("ftAttempts", "ft_attempts", "bigint"),
    ("totalRb", "rebounds", "bigint"),
    ("assists", "assists", "bigint"),
    ("steals", "steals", "bigint"),
    ("blocks", "blocks", "bigint"),
    ("turnovers", "turnovers", "bigint"),
    ("personalFouls", "fouls", "bigint"),
    ("ftPercent", "ft_pct", "double"),
    ("twoPercent", "two_pct", "double"),
    ("threePercent", "three_pct", "double"),
    ("fieldPercent", "field_pct", "double"),
    ("onCourt.for", "on_court_for", "bigint"),
    ("onCourt.against", "on_court_against", "bigint"),
]
# Text of a number; Java would also read "12f", "0x1p3" and "NaN" as doubles.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
NESTED_OBJECTS = ["bio", "onCourt"]
FLAT_COLUMNS = ["player_id", "player_name", "team", "age", "position", "games", "minutes_pg", "points",
                "two_made", "two_attempts", "three_made", "three_attempts", "ft_made", "ft_attempts",
                "rebounds", "assists", "steals", "blocks", "turnovers", "fouls", "ft_pct", "two_pct",
                "three_pct", "field_pct", "on_court_for", "on_court_against"]


def parsed_body(body: Column | str = "body") -> Column:
    """The body as one JSON value; NULL when it is not exactly one complete value.

    Spark's parser stops at the end of the first value and ignores what
    follows.  So the body is parsed as the first element of an array whose
    last element is a checksum of the body: only a single complete value
    leaves that checksum in second place.
    """
    b = F.col(body) if isinstance(body, str) else body
    mark = F.xxhash64(b).cast("string")
    pair = F.try_parse_json(F.concat(F.lit("["), b, F.lit(',"'), mark, F.lit('"]')))
    return F.when(F.try_variant_get(pair, "$[1]", "string") == mark, F.try_variant_get(pair, "$[0]", "variant"))


def outcome_expr(status: Column, error: Column, doc: Column) -> Column:
    """Status and error decide first; then the body must be one JSON value; then emptiness."""
    failed = status.isNull() | (status < 200) | (status > 299) | error.isNotNull()
    kind = F.schema_of_variant(doc)
    no_items = F.size(F.try_variant_get(doc, "$", "array<variant>")) == 0
    empty = F.is_variant_null(doc) | F.coalesce(no_items, F.lit(False)) | (kind == F.lit("OBJECT<>"))
    return (F.when(failed, F.lit(FAILED))
            .when(doc.isNull(), F.lit(MALFORMED))
            .when(empty, F.lit(EMPTY))
            .otherwise(F.lit(GOOD)))


def records_expr(doc: Column) -> Column:
    """The body's records as ARRAY<VARIANT>: the array itself, or a one-element array for an object."""
    as_array = F.try_variant_get(doc, "$", "array<variant>")
    as_object = F.when(F.schema_of_variant(doc).startswith("OBJECT"), F.array(doc))
    return F.coalesce(as_array, as_object)


def triage(pages: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``records`` (record count of good fetches) to each landed fetch."""
    # A record that names a field twice is still a record; the last value counts.
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = parsed_body("body")
    with_doc = pages.withColumn("_doc", doc)
    outcome = outcome_expr(F.col("http_status"), F.col("error"), F.col("_doc"))
    with_doc = with_doc.withColumn("outcome", outcome)
    records = F.when(F.col("outcome") == GOOD, F.size(records_expr(F.col("_doc")))).cast("int")
    return with_doc.withColumn("records", records)


def payload_triage(pages: DataFrame) -> DataFrame:
    return triage(pages).select("page_id", "season", "page_no", "outcome", "records")


def _fetch_order() -> list[Column]:
    return [F.col("fetched_at"), F.col("page_id")]


def latest_pages(pages: DataFrame) -> DataFrame:
    """Per (season, page_no): fetch count, the latest good fetch and the page's outcome.

    One grouped aggregation with ``max(struct(fetched_at, page_id))`` for
    the latest good fetch and for the latest fetch overall; no fetch body
    crosses the shuffle.
    """
    return latest_of_triaged(triage(pages))


def latest_of_triaged(t: DataFrame) -> DataFrame:
    """``latest_pages`` for fetches that ``triage`` already classified."""
    latest_good = F.max(F.when(F.col("outcome") == GOOD, F.struct(*_fetch_order()))).alias("_good")
    latest_any = F.max(F.struct(*_fetch_order(), F.col("outcome"))).alias("_any")
    agg = t.groupBy("season", "page_no").agg(F.count(F.lit(1)).alias("fetches"), latest_good, latest_any)
    return agg.select(
        "season", "page_no", "fetches",
        F.col("_good.page_id").alias("chosen_page_id"),
        F.when(F.col("_good").isNotNull(), F.lit(GOOD)).otherwise(F.col("_any.outcome")).alias("outcome"),
    )


def chosen_fetches(pages: DataFrame) -> DataFrame:
    """The landed rows that count: for each page, its latest good fetch.

    The choice is made on (season, page_no, fetched_at, page_id) only and
    joined back by page_id, so bodies are not shuffled to pick one.
    """
    chosen = latest_pages(pages).where(F.col("chosen_page_id").isNotNull()).select(
        F.col("chosen_page_id").alias("page_id"))
    return pages.join(chosen, "page_id", "left_semi")


def typed_field(rec: Column, path: str, dtype: str) -> Column:
    """Read one record field with the feed's lenient typing.

    Integers accept JSON numbers or numeric strings of integral value
    (``12.0`` and ``"12"`` give 12); doubles accept numbers and numeric
    strings; strings keep scalar text exactly.  Booleans, objects, arrays
    and anything else give NULL.  Each field costs a few direct path reads;
    the slower type inspection only runs for text that looks like an object
    or an array.
    """
    p = "$." + path if path else "$"
    text = F.try_variant_get(rec, p, "string")
    if dtype == "string":
        maybe_nested = text.startswith("{") | text.startswith("[")
        kind = F.schema_of_variant(F.try_variant_get(rec, p, "variant"))
        nested = F.when(maybe_nested, kind.startswith("OBJECT") | kind.startswith("ARRAY")).otherwise(F.lit(False))
        return F.when(~nested, text)
    is_bool = text.isin("true", "false") & F.try_variant_get(rec, p, "boolean").isNotNull()
    d = F.when(~is_bool & text.rlike(NUMBER), F.try_variant_get(rec, p, "double"))
    if dtype == "double":
        return d
    exact = F.try_variant_get(rec, p, dtype)
    integral = d.isNotNull() & (d == F.floor(d))
    return F.when(integral, F.coalesce(exact, F.when(F.abs(d) < 2.0**63, d.try_cast(dtype))))


TOP_FIELDS = sorted({path.split(".")[0] for path, _, _ in RECORD_FIELDS} | {"season"})
RECORD_STRUCT = "struct<" + ",".join(f"`{f}`:variant" for f in TOP_FIELDS) + ">"


def record_fields(rec: Column) -> list[Column]:
    """Typed, flattened columns of one record.

    The record object is split into its top-level fields in one cast, and
    each field is typed from its own small value; a record that is not an
    object yields NULL fields.
    """
    fields = F.try_variant_get(rec, "$", RECORD_STRUCT)
    out = [typed_field(fields["season"], "", "string").alias("feed_season")]
    for path, col, dtype in RECORD_FIELDS:
        top, _, rest = path.partition(".")
        out.append(typed_field(fields[top], rest, dtype).alias(col))
    return out


def flatten_records(fetches: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per record of each good fetch, with typed, flattened fields.

    ``record_index`` is the 0-based position in the body (0 for an object
    body); ``season`` is the requested season; ``feed_season`` is the
    record's own label.  ``extra`` names fetch columns to carry along.
    """
    return flatten_triaged(triage(fetches), extra)


def flatten_triaged(triaged: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """``flatten_records`` for fetches that ``triage`` already parsed."""
    extra = extra or []
    t = triaged.where(F.col("outcome") == GOOD)
    recs = t.select("page_id", "season", *extra,
                    F.posexplode(records_expr(F.col("_doc"))).alias("record_index", "_rec"))
    return recs.select("page_id", F.col("record_index").cast("int").alias("record_index"), "season", *extra,
                       *record_fields(F.col("_rec")))


JSON_FLATTEN_COLUMNS = ["page_id", "record_index", "season", "feed_season"] + FLAT_COLUMNS


def json_flatten(pages: DataFrame) -> DataFrame:
    return flatten_records(pages).select(*JSON_FLATTEN_COLUMNS)


def feed_field_profile(pages: DataFrame) -> DataFrame:
    """Per season and top-level field: records, presence, non-null and wrongly typed values.

    Records come from each page's chosen fetch.  Each becomes one row per
    field, and one grouped aggregation counts them; a record's first field
    stands for the record itself, as does a row without fields.
    """
    t = triage(chosen_fetches(pages)).where(F.col("outcome") == GOOD)
    recs = t.select("season", F.explode(records_expr(F.col("_doc"))).alias("_rec"))
    mapped = {}
    for path, col, dtype in RECORD_FIELDS:
        top = path.split(".")[0]
        if top not in NESTED_OBJECTS:
            mapped[top] = (col, dtype)
    mapped["season"] = ("feed_season", "string")
    members = F.try_variant_get(F.col("_rec"), "$", "map<string,variant>")
    fields = recs.select("season", "_rec", F.posexplode_outer(members).alias("_pos", "field", "_value"))
    value = F.col("_value")
    non_null = ~F.is_variant_null(value)
    wrong = F.lit(None).cast("boolean")
    for field_name, (col, dtype) in mapped.items():
        bad = typed_field(F.col("_rec"), field_name, dtype).isNull()
        wrong = F.when(F.col("field") == field_name, bad).otherwise(wrong)
    for obj in NESTED_OBJECTS:
        not_obj = ~F.schema_of_variant(value).startswith("OBJECT")
        wrong = F.when(F.col("field") == obj, not_obj).otherwise(wrong)
    is_mapped = F.col("field").isin(list(mapped) + NESTED_OBJECTS)
    first = F.coalesce(F.col("_pos") == 0, F.lit(True))
    profiled = fields.select("season", "field", first.alias("_first"), non_null.alias("_nn"), (non_null & wrong).alias("_wrong"),
                             is_mapped.alias("_mapped"))
    agg = profiled.groupBy("season", "field").agg(
        F.count(F.lit(1)).alias("present"), F.count_if("_nn").alias("non_null"),
        F.count_if("_wrong").alias("_w"), F.max("_mapped").alias("_m"), F.count_if("_first").alias("_records"))
    agg = agg.withColumn("_n", F.sum("_records").over(Window.partitionBy("season")))
    return agg.where(F.col("field").isNotNull()).select("season", "field", F.col("_n").cast("bigint").alias("records"), F.col("present").cast("bigint"),
                      F.col("non_null").cast("bigint"),
                      F.when(F.col("_m"), F.col("_w")).cast("bigint").alias("wrong_type"))
