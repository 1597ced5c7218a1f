"""Loading the raw exports into the four typed tables.

* ``load_deals`` turns the deal feed (one row per deal per export) into one
  current row per deal: the row with the latest ``extract_ts``, its dates and
  amount trimmed and typed, the product name repaired.  A current row that
  fails a check is rejected with its reasons; no earlier row replaces it.
* ``load_dimension`` keeps the rows of accounts, products or sales_teams whose
  key occurs once (after exact repeats collapse) and whose text fits the
  declared lengths.  Kept rows are unchanged.

Both return the kept rows and the rejected rows side by side; the publish
functions in ``pipelens.sources.warehouse`` write them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipelens import schemas
from pipelens.functions.text import parse_amount, parse_date, recode, too_long, trim_padding
from pipelens.session import durable

# The columns of the deal feed that are text there and dates or an amount in the deals table.
RAW_COLUMNS = (*schemas.FEED_DATE_COLUMNS, schemas.FEED_AMOUNT_COLUMN)

# Up to so many repeated ids (8 bytes each) are sent to every task; with more of them, all records are shuffled.
BROADCAST_IDS = 1_000_000


@dataclass(frozen=True)
class LoadResult:
    kept: DataFrame
    rejected: DataFrame


# ---------------------------------------------------------------- deal feed


def current_feed_rows(feed: DataFrame, as_of: Column | None = None, also_by: Sequence[str] = ()) -> DataFrame:
    """The latest row of each opportunity_id (rows equal on id and extract_ts are copies).

    With ``as_of``, only rows exported at or before it are considered; with ``also_by``,
    each value of these columns has a latest row of its own.  Spark
    applies the ``row_number() = 1`` filter as a per-partition group limit
    before the shuffle, so replayed exports are dropped map-side.
    """
    if as_of is not None:
        feed = feed.filter(F.col("extract_ts") <= as_of)
    latest = Window.partitionBy("opportunity_id", *also_by).orderBy(F.col("extract_ts").desc())
    return feed.withColumn("__rn", F.row_number().over(latest)).filter(F.col("__rn") == 1).drop("__rn")


def _text_of(feed: DataFrame, name: str) -> Column:
    return F.col(f"__text_{name}") if f"__text_{name}" in feed.columns else trim_padding(F.col(name))


def _typed_of(feed: DataFrame, name: str) -> Column:
    if f"__typed_{name}" in feed.columns:
        return F.col(f"__typed_{name}")
    return (parse_date if name in schemas.FEED_DATE_COLUMNS else parse_amount)(_text_of(feed, name))


def parsed_feed(feed: DataFrame) -> DataFrame:
    """The feed with its dates and amount also trimmed (``__text_<name>``) and typed (``__typed_<name>``).

    As columns of their own they are worked out once per row, however often they are used.
    """
    texts = feed.withColumns({f"__text_{name}": _text_of(feed, name) for name in RAW_COLUMNS})
    return texts.withColumns({f"__typed_{name}": _typed_of(texts, name) for name in RAW_COLUMNS})


def unparsed(feed: DataFrame, name: str) -> Column:
    """Whether a row's text in this column is neither blank nor valid."""
    return F.coalesce(_text_of(feed, name) != F.lit(""), F.lit(False)) & _typed_of(feed, name).isNull()


def with_problems(feed: DataFrame) -> DataFrame:
    """``parsed_feed`` with its ``feed_problems`` as ``__problems``."""
    parsed = parsed_feed(feed)
    return parsed.withColumn("__problems", feed_problems(parsed))


def feed_problems(feed: DataFrame) -> Column:
    """Array of (column_name, reason) for every check a feed row fails."""
    checks = [(name, "too_long", too_long(F.col(name), limit)) for name, limit in schemas.TEXT_LIMITS["deals"].items()]
    checks += [(name, "bad_date", unparsed(feed, name)) for name in schemas.FEED_DATE_COLUMNS]
    checks.append((schemas.FEED_AMOUNT_COLUMN, "bad_number", unparsed(feed, schemas.FEED_AMOUNT_COLUMN)))
    items = [
        F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(reason).alias("reason")))
        for col, reason, cond in checks
    ]
    none = F.array().cast("array<struct<column_name:string,reason:string>>")
    # Hardly any row fails, so the others are spared the making of an array.
    return F.when(reduce(Column.__or__, [cond for *_, cond in checks]), F.array_compact(F.array(*items))).otherwise(none)


def typed_deal_columns(repairs: dict[str, str] | None = None) -> list[Column]:
    """Columns of ``parsed_feed`` typed as the deals table; product names repaired."""
    repairs = schemas.PRODUCT_REPAIRS if repairs is None else repairs
    return [
        F.col("opportunity_id"),
        F.col("sales_agent"),
        recode(F.col("product"), repairs).alias("product"),
        F.col("account"),
        F.col("deal_stage"),
        *[F.col(f"__typed_{name}").alias(name) for name in RAW_COLUMNS],
    ]


def checked_current_rows(feed: DataFrame) -> DataFrame:
    """Current feed rows with ``__problems`` (empty when the row is valid)."""
    return with_problems(current_feed_rows(feed))


def load_deals(feed: DataFrame, repairs: dict[str, str] | None = None) -> LoadResult:
    checked = checked_current_rows(feed)
    ok = F.size("__problems") == 0
    kept = checked.filter(ok).select(*typed_deal_columns(repairs))
    rejected = checked.filter(~ok).select(
        *[F.col(c) for c in feed.columns],
        F.transform("__problems", lambda p: F.concat(p["column_name"], F.lit(":"), p["reason"])).alias("reasons"),
    )
    return LoadResult(kept, rejected)


def typed_feed(feed: DataFrame) -> DataFrame:
    """Every feed row with the typed deal columns, ``extract_ts`` and ``__rejected``, true if it fails a check."""
    parsed = parsed_feed(feed)
    failed = [unparsed(parsed, name) for name in RAW_COLUMNS]
    failed += [too_long(F.col(name), limit) for name, limit in schemas.TEXT_LIMITS["deals"].items()]
    return parsed.select(*typed_deal_columns(), "extract_ts", reduce(Column.__or__, failed).alias("__rejected"))


def deals_from_feed(feed: DataFrame, only: Column | None = None) -> DataFrame:
    """The typed deals: what the loaded deals table holds, or those for which ``only`` is true.

    Rows are typed and checked before each deal's latest is chosen, so a report shuffles
    only the typed columns that it uses and one flag, never the raw text.  Of a row for which
    ``only`` is not true, no more than its id and time is sorted and shuffled.
    """
    typed = typed_feed(feed)
    if only is None:
        return valid_deals(current_feed_rows(typed))
    deal = F.when(only & ~F.col("__rejected"), F.struct(*schemas.DEAL_COLUMNS[1:])).alias("__deal")
    latest = current_feed_rows(typed.select("opportunity_id", "extract_ts", deal))
    return latest.filter(F.col("__deal").isNotNull()).select("opportunity_id", "__deal.*")


def valid_deals(typed: DataFrame) -> DataFrame:
    """The typed deals among rows of ``typed_feed``."""
    return typed.filter(~F.col("__rejected")).select(*schemas.DEAL_COLUMNS)


def _copies_counted(records: DataFrame) -> DataFrame:
    """Distinct records with ``copies`` and ``__rows_for_id``, the number of distinct ones with their id."""
    by_id = records.repartition("opportunity_id")  # serves both the count of copies and that of rows for an id
    distinct = by_id.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("copies"))
    return distinct.withColumn("__rows_for_id", F.count(F.lit(1)).over(Window.partitionBy("opportunity_id")))


def checked_single_rows(records: DataFrame) -> DataFrame:
    """Records of an export without export times, with ``__problems`` and ``copies``.

    Nothing tells which of several differing records with one id is current, so all of
    them are rejected.  Exact repeats count once.  Records come with ``malformed`` and
    ``record``, as the CSV reader gives them.
    """
    # Ids are compared by their hash first: few occur again, and the other records need not be shuffled.
    seen = F.xxhash64("opportunity_id").alias("__id")
    again = durable(records.groupBy(seen).agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1").select("__id"))
    if again.count() > BROADCAST_IDS:
        counted = _copies_counted(records)
    else:
        met_again = F.broadcast(again)
        hashed = records.withColumn("__id", seen)
        once = hashed.join(met_again, "__id", "left_anti").drop("__id")
        once = once.withColumns({"copies": F.lit(1).cast("long"), "__rows_for_id": F.lit(1).cast("long")})
        counted = once.unionByName(_copies_counted(hashed.join(met_again, "__id", "left_semi").drop("__id")))

    def problem(condition: Column, column: str, reason: str) -> Column:
        return F.when(condition, F.struct(F.lit(column).alias("column_name"), F.lit(reason).alias("reason")))

    more = F.array_compact(
        F.array(
            problem(F.col("__rows_for_id") > 1, "opportunity_id", "repeated_key"),
            problem(F.col("malformed") == schemas.FIELD_COUNT, "record", schemas.FIELD_COUNT),
        )
    )
    return with_problems(counted).withColumn("__problems", F.concat("__problems", more)).drop("__rows_for_id")


def validated_for_write(checked: DataFrame, repairs: dict[str, str] | None = None) -> DataFrame:
    """Typed checked rows plus raw text and reasons, with ``status`` 'kept' or 'rejected'.

    Written once, split by status into the deals table and its quarantine.  Only rejected
    rows carry their raw text, as the deals table does not show it.  Records of a
    CSV export keep their ``malformed`` reason, text and number of copies.
    """
    ok = F.size("__problems") == 0
    raw = [F.when(~ok, F.col(c)).alias(f"raw_{c}") for c in ("engage_date", "close_date", "close_value")]
    return parsed_feed(checked).select(
        *typed_deal_columns(repairs),
        *raw,
        F.col("extract_ts"),
        *[F.col(c) for c in ("malformed", "record", "copies") if c in checked.columns],
        F.when(~ok, F.transform("__problems", lambda p: F.concat(p["column_name"], F.lit(":"), p["reason"]))).alias(
            "reasons"
        ),
        F.when(ok, F.lit("kept")).otherwise(F.lit("rejected")).alias("status"),
    )


def current_for_write(feed: DataFrame) -> DataFrame:
    """Each deal's latest row as ``validated_for_write`` gives it.

    Rows are typed and checked before the latest is chosen.  What only a rejected row has
    goes with it as one value, so that the others stay small when they are sorted and shuffled.
    """
    checked = validated_for_write(with_problems(feed))
    plain = [*schemas.DEAL_COLUMNS, "extract_ts"]
    more = F.when(F.col("status") == "rejected", F.struct(*[c for c in checked.columns if c not in plain]))
    latest = current_feed_rows(checked.select(*plain, more.alias("__more")))
    return latest.select(*plain, "__more.*").fillna("kept", "status")


# ---------------------------------------------------------------- dimensions


def dimension_checks(table: str, distinct_rows: DataFrame) -> Column:
    """Reasons a distinct dimension row is rejected."""
    key = schemas.KEYS[table]
    items = [
        F.when(F.col(key).isNull(), F.lit("null_key")),
        F.when(F.col("__rows_for_key") > 1, F.lit("repeated_key")),
    ]
    for name, limit in schemas.TEXT_LIMITS[table].items():
        items.append(F.when(too_long(F.col(name), limit), F.lit(f"{name}:too_long")))
    return F.array_compact(F.array(*items))


def checked_dimension(raw: DataFrame, table: str) -> DataFrame:
    """Distinct rows of a dimension with ``copies`` (input rows it stands for)
    and ``reasons`` (empty when the row is kept)."""
    key = schemas.KEYS[table]
    cols = [f.name for f in schemas.DIMENSION_SCHEMAS[table].fields]
    distinct_rows = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    checked = distinct_rows.withColumn("__rows_for_key", F.count(F.lit(1)).over(Window.partitionBy(key)))
    return checked.withColumn("reasons", dimension_checks(table, checked)).drop("__rows_for_key")


def checked_csv_dimension(records: DataFrame, table: str) -> DataFrame:
    """As ``checked_dimension`` for the records of a CSV export.

    Malformed records are set apart first, with their reason and text; the sound ones
    are checked as if they were the whole export.
    """
    cols = [f.name for f in schemas.DIMENSION_SCHEMAS[table].fields]
    sound = checked_dimension(records.filter(F.col("malformed").isNull()), table)
    broken = records.filter(F.col("malformed").isNotNull()).groupBy(*cols, "malformed", "record")
    rejected = broken.agg(F.count(F.lit(1)).alias("copies")).withColumn("reasons", F.array("malformed"))
    return sound.unionByName(rejected, allowMissingColumns=True)


def load_dimension(raw: DataFrame, table: str) -> LoadResult:
    """Keep rows whose key is unique once exact repeats collapse and whose text fits.

    ``rejected`` has one row per distinct rejected row, with ``copies``, the
    number of input rows it stands for, and ``reasons``.
    """
    cols = [f.name for f in schemas.DIMENSION_SCHEMAS[table].fields]
    checked = checked_dimension(raw, table)
    ok = F.size("reasons") == 0
    kept = checked.filter(ok).select(*cols)
    rejected = checked.filter(~ok).select(*cols, "copies", "reasons")
    return LoadResult(kept, rejected)


def accounts_from_export(raw: DataFrame) -> DataFrame:
    return load_dimension(raw, "accounts").kept


def products_from_export(raw: DataFrame) -> DataFrame:
    return load_dimension(raw, "products").kept


def teams_from_export(raw: DataFrame) -> DataFrame:
    return load_dimension(raw, "sales_teams").kept
