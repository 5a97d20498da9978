"""Landed API responses: reading, decoding, acceptance and flattening.

A landed response is one row of ``(response_id, endpoint, coin_id, status,
fetched_at, landed_at, body)``.  Snapshot bodies (endpoint ``markets``) are
JSON arrays of coin objects; history bodies (endpoint ``market_chart``) are
JSON objects whose ``prices`` is a list of ``[epoch_ms, price]`` pairs.

Bodies are parsed once, to variants, which keep the JSON type of every value and
all digits of a number; :mod:`quotelake.functions.columns` coerces them later.  A
body that isn't one complete JSON value counts as malformed.  Of a key that an object
repeats, the last value counts.  Decoding is a narrow
transformation: it runs where the rows are and needs no shuffle.  A response
can land more than once; copies share ``response_id`` and are removed only
where a report counts each response once, and always after the body has been
reduced to small columns, so bodies are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import LEADING_INTEGER, load_time, on_utc_day, to_double_or_zero
from ..schemas import ENVELOPE, HISTORY_ENDPOINT, HTTP_OK, MARKETS_ENDPOINT, SNAPSHOT_FIELDS

# The keys and values of a JSON object; null for any other value.
OBJECT_TYPE = "map<string,variant>"
ARRAY_TYPE = "array<variant>"

# What rows of single items carry along when they also serve reports on whole responses.
RESPONSE_COLUMNS = ("endpoint", "status", "coin_id", "response_reason")


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read landed responses from Parquet with the declared envelope schema."""
    return spark.read.schema(ENVELOPE).parquet(path)


def fetched_on(landed: DataFrame, day) -> DataFrame:
    """Responses fetched on a UTC day (a range filter the scan can push down)."""
    return landed.where(on_utc_day("fetched_at", day))


def with_parsed(rows: DataFrame, text: str, name: str, only: Column | bool = True) -> DataFrame:
    """``rows`` with the JSON of ``text``, where ``only`` holds, as first item of a variant array ``name``, and whether it is one complete value as ``name_complete``.

    The text is parsed with a marker behind it, so anything after its value is noticed.  Spark
    refuses repeated keys unless its session setting allows them; it notes the setting
    in the plan, so the setting is put back at once.
    """
    setting = "spark.sql.variant.allowDuplicateKeys"
    before = rows.sparkSession.conf.get(setting)
    rows.sparkSession.conf.set(setting, "true")
    try:
        wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))
        parsed = rows.withColumn(name, F.when(F.lit(True) if only is True else only, wrapped))
    finally:
        rows.sparkSession.conf.set(setting, before)
    ended = F.try_variant_get(name, "$[1]", "string").eqNullSafe("end")
    return parsed.withColumn(f"{name}_complete", ended & F.try_variant_get(name, "$[2]", "variant").isNull())


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed responses from JSON-lines text: the envelope's columns, ``broken``, and the ``line`` and ``file`` they come from.

    A line that isn't one complete JSON object is ``broken`` and gives nulls for the whole
    envelope, so an interrupted write never loads in part.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))
    parsed = with_parsed(lines, "line", "_parsed")
    whole = F.col("_parsed_complete") & F.try_variant_get("_parsed", "$[0]", OBJECT_TYPE).isNotNull()
    fields = [F.when(whole, F.try_variant_get("_parsed", f"$[0].{f.name}", f.dataType.simpleString())).alias(f.name) for f in ENVELOPE]
    return parsed.select(*fields, (~whole).alias("broken"), "line", "file")


def with_decoded_body(landed: DataFrame) -> DataFrame:
    """Add ``elements`` (snapshot array items) and ``prices`` (history pairs), both arrays of variants.

    ``elements`` is null unless the body is a complete JSON array of a
    ``markets`` response; ``prices`` is null unless the body is a complete JSON
    object of a ``market_chart`` response holding a ``prices`` array.
    ``is_object`` tells whether a history body is a complete JSON object.
    Filtering on the new columns would parse each body again; callers filter after
    exploding or aggregating.
    """
    is_markets = F.col("endpoint") == MARKETS_ENDPOINT
    is_history = F.col("endpoint") == HISTORY_ENDPOINT
    parsed = with_parsed(landed, "body", "_parsed", only=is_markets | is_history)
    complete = F.col("_parsed_complete")
    return parsed.select(
        *landed.columns,
        F.when(is_markets & complete, F.try_variant_get("_parsed", "$[0]", ARRAY_TYPE)).alias("elements"),
        F.when(is_history, complete & F.try_variant_get("_parsed", "$[0]", OBJECT_TYPE).isNotNull()).alias("is_object"),
        F.when(is_history & complete, F.try_variant_get("_parsed", "$[0].prices", ARRAY_TYPE)).alias("prices"),
    )


def rejection_reason() -> Column:
    """Why a decoded response cannot be loaded, or null when it is accepted."""
    endpoint = F.col("endpoint")
    malformed = (
        F.col("body").isNull()
        | ((endpoint == MARKETS_ENDPOINT) & F.col("elements").isNull())
        | ((endpoint == HISTORY_ENDPOINT) & ~F.coalesce(F.col("is_object"), F.lit(False)))
        | ~endpoint.isin(MARKETS_ENDPOINT, HISTORY_ENDPOINT)
    )
    return (
        F.when(F.col("status") != HTTP_OK, F.lit("http_status"))
        .when(malformed, F.lit("malformed_body"))
        .when((endpoint == HISTORY_ENDPOINT) & F.col("prices").isNull(), F.lit("no_prices"))
    )


def classify(landed: DataFrame) -> DataFrame:
    """Decoded responses with a ``reason`` column (null for accepted responses)."""
    return with_decoded_body(landed).withColumn("reason", rejection_reason())


def fetched_histories(decoded: DataFrame) -> DataFrame:
    """Histories fetched without error; those whose ``prices`` is null are not accepted."""
    return decoded.where((F.col("endpoint") == HISTORY_ENDPOINT) & (F.col("status") == HTTP_OK))


def snapshot_elements(decoded: DataFrame, with_responses: bool = False) -> DataFrame:
    """One row per array element of each accepted snapshot landing.

    Columns: response_id, fetched_at, loaded_at, position (0-based int),
    present (the used fields that it holds, in the fixed order), and the twelve
    used fields as text (all null when the element is not an object).

    With ``with_responses`` every decoded response is kept, so one pass over
    the bodies serves both response-level and element-level reports: any
    response that is not an accepted snapshot (or is an empty one) gives one
    row with a null position, and endpoint, coin_id, status, the response's
    ``reason`` (as ``response_reason``) and the ``element`` itself are carried along.
    """
    response = ["response_id", "fetched_at", load_time("fetched_at").alias("loaded_at")]
    if with_responses:
        response += ["endpoint", "status", F.col("coin_id").cast("string").alias("coin_id"), F.col("reason").alias("response_reason")]
    else:
        decoded = decoded.where((F.col("endpoint") == MARKETS_ENDPOINT) & (F.col("status") == HTTP_OK))
    items = F.when(F.col("status") == HTTP_OK, F.col("elements"))
    exploded = decoded.select(*response, F.posexplode_outer(items).alias("position", "element"))
    carried = [c for c in RESPONSE_COLUMNS if c in exploded.columns]
    if with_responses:
        carried.append("element")
    elements = exploded.select(
        "response_id",
        "fetched_at",
        "loaded_at",
        "position",
        present_fields(F.map_keys(F.try_variant_get("element", "$", OBJECT_TYPE))).alias("present"),
        *[F.try_variant_get("element", f"$.{name}", "string").alias(name) for name in SNAPSHOT_FIELDS],
        *carried,
    )
    return elements if with_responses else elements.where(F.col("position").isNotNull())


def present_fields(keys: Column) -> Column:
    """The used snapshot fields among the keys of an object, in the fixed order; none when ``keys`` is null."""
    keys = F.coalesce(keys, F.array().cast("array<string>"))
    return F.filter(F.array(*[F.lit(n) for n in SNAPSHOT_FIELDS]), lambda name: F.array_contains(keys, name))


def pair_time(pair: Column) -> Column:
    """The epoch milliseconds that lead a price pair; null unless it is an array that starts with an integer."""
    text = F.regexp_extract(F.to_json(pair), LEADING_INTEGER, 1)
    return F.when(text != "", text.try_cast("bigint"))


def pair_price(pair: Column) -> Column:
    """The price of a price pair; 0.0 when missing or unreadable."""
    return to_double_or_zero(F.try_variant_get(pair, "$[1]", "string"))


def history_pairs(decoded: DataFrame) -> DataFrame:
    """One row per readable element of ``prices`` of each accepted history landing.

    Columns: response_id, coin_id, fetched_at, loaded_at, position (int),
    ts_ms (bigint) and price (double, 0.0 when missing or unreadable).  Pairs
    whose first item is absent or not an integer are dropped.
    """
    exploded = fetched_histories(decoded).select(
        "response_id",
        F.col("coin_id").cast("string").alias("coin_id"),
        "fetched_at",
        load_time("fetched_at").alias("loaded_at"),
        F.posexplode_outer("prices").alias("position", "pair"),
    )
    return exploded.select(
        "response_id",
        "coin_id",
        "fetched_at",
        "loaded_at",
        "position",
        pair_time(F.col("pair")).alias("ts_ms"),
        pair_price(F.col("pair")).alias("price"),
    ).where(F.col("ts_ms").isNotNull())


def once_per_response(df: DataFrame, *key: str) -> DataFrame:
    """Drop the copies that repeated landings of one response produce.

    Copies are identical, so any survivor is right.  Callers apply this to
    narrow projections (never to bodies) so the shuffle moves few bytes, and
    the aggregate combines copies map-side before the exchange.
    """
    return df.dropDuplicates(list(key) or ["response_id"])
