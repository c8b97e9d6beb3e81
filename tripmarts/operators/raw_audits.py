"""Raw data audits: the rows dropped during staging, their rejection reasons and their source files."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    getbit,
    inline,
    lit,
    month,
    posexplode,
    shiftright,
    struct,
    translate,
    when,
    year,
)

from tripmarts.functions.amounts import amount_sum, exact_sum
from tripmarts.functions.clock import month_of
from tripmarts.functions.columns import null_as_false, alias_columns, or_zero, percent
from tripmarts.operators.conform import conform
from tripmarts.operators.joins import null_safe_join
from tripmarts.operators.profiling import collect_distinct_dates
from tripmarts.operators.staging import DEFAULT_RULES, ValidationRules, valid_rows
from tripmarts.schema import RAW_TRIP_KEY
from tripmarts.session import checkpoint


def rejected_rows(raw: DataFrame, rules: ValidationRules = DEFAULT_RULES) -> DataFrame:
    """Return the rows that fail staging validation, with all violated rules listed in ``reasons``."""
    reasons = concat_ws(
        ",", *[when(is_violated, name) for name, is_violated in rules.broken().items()]
    )
    return (
        conform(raw)
        .filter(~null_as_false(rules.accept()))
        .withColumn("reasons", reasons)
    )


def rule_impact(raw: DataFrame, rules: ValidationRules = DEFAULT_RULES) -> DataFrame:
    """Report each rule's failed row count, plus the row count and revenue rejected by that rule alone."""
    violations = rules.broken()
    total_amount = col("total_amount")
    violation_patterns = (
        conform(raw)
        .filter(~null_as_false(rules.accept()))
        .groupBy(*alias_columns(violations))
        .agg(
            count("*").alias("rows"),
            exact_sum(when(total_amount > 0, total_amount)).alias("revenue"),
        )
    )
    is_sole_violation = reduce(add, [col(name).cast("int") for name in violations]) == 1
    impacts = [
        struct(
            lit(name).alias("rule_name"),
            or_zero(F.sum(when(col(name), col("rows")))).alias("failed_rows"),
            or_zero(F.sum(when(col(name) & is_sole_violation, col("rows")))).alias(
                "sole_rows"
            ),
            amount_sum(when(col(name) & is_sole_violation, col("revenue"))).alias(
                "sole_revenue"
            ),
        )
        for name in violations
    ]
    return violation_patterns.agg(array(*impacts).alias("impacts")).select(
        inline("impacts")
    )


class _FileBitsets:
    """Bitset encoding of source files, with one bit per distinct ``file_month`` packed into 64-bit words.

    Unlike ``collect_set``, bitsets let Spark use its fast hash aggregation when grouping by trip. Rows with a
    null month are treated as one additional file, ordered as the newest.
    """

    def __init__(self, rows: DataFrame):
        months = sorted(collect_distinct_dates(rows, "file_month"))
        self.months = lit([*months, None]).cast("array<date>")
        self.words = [
            f"files_{word_index}" for word_index in range(len(months) // 64 + 1)
        ]

    def of_group(self) -> list[Column]:
        """Return one aggregate expression per word to build the bitset of a group's files."""
        index = (
            coalesce(
                array_position(self.months, col("file_month")), F.size(self.months)
            )
            - 1
        ).cast("int")
        bit_mask = call_function("shiftleft", lit(1).cast("bigint"), index % 64)
        return [
            bit_or(
                when(shiftright(index, 6) == word_index, bit_mask).otherwise(0)
            ).alias(name)
            for word_index, name in enumerate(self.words)
        ]

    def size(self) -> Column:
        return reduce(add, map(bit_count, self.words)).cast("bigint")

    def members(self) -> Column:
        """Decode the bitset into an array of months, oldest first."""
        words = array(*self.words)
        return F.filter(
            self.months,
            lambda _, index: getbit(words[shiftright(index, 6)], index % 64) == 1,
        )


def duplicate_keys(raw: DataFrame, rules: ValidationRules = DEFAULT_RULES) -> DataFrame:
    """Return trip keys with multiple valid records, with their record count, file count and total amount range."""
    file_bitsets = _FileBitsets(raw)
    min_max_exprs = {
        "min_total_amount": F.min("total_amount"),
        "max_total_amount": F.max("total_amount"),
    }
    return (
        valid_rows(raw, rules)
        .groupBy(*RAW_TRIP_KEY)
        .agg(
            count("*").alias("n_records"),
            *file_bitsets.of_group(),
            *alias_columns(min_max_exprs),
        )
        .filter(col("n_records") > 1)
        .select(
            *RAW_TRIP_KEY,
            "n_records",
            file_bitsets.size().alias("n_files"),
            *min_max_exprs,
        )
    )


def staging_funnel(raw: DataFrame, rules: ValidationRules = DEFAULT_RULES) -> DataFrame:
    """Break down each file's row count into invalid rows, in-file duplicates, previously sent trips and new trips."""
    row_counts = checkpoint(
        conform(raw)
        .groupBy("file_month")
        .agg(count("*").alias("rows"), count_if(rules.accept()).alias("valid"))
    )
    file_bitsets = _FileBitsets(row_counts)
    trip_counts = (
        valid_rows(raw, rules)
        .groupBy(*RAW_TRIP_KEY)
        .agg(*file_bitsets.of_group())
        .groupBy(*file_bitsets.words)
        .count()
        .select(
            "count",
            posexplode(file_bitsets.members()).alias("earlier_files", "file_month"),
        )
        .groupBy("file_month")
        .agg(
            F.sum("count").alias("trips"),
            F.sum(when(col("earlier_files") == 0, col("count")).otherwise(0)).alias(
                "new"
            ),
        )
    )
    return null_safe_join(row_counts, trip_counts, ["file_month"], "left").select(
        "file_month",
        col("rows").alias("raw_rows"),
        (col("rows") - col("valid")).alias("invalid_rows"),
        (col("valid") - or_zero("trips")).alias("repeated_rows"),
        or_zero(col("trips") - col("new")).alias("resent_trips"),
        or_zero("new").alias("new_trips"),
    )


def late_rows_by_month(
    raw: DataFrame, rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Count each file's rows by pickup month. ``months_late`` is negative for pickups after the file's month."""
    months_late = 12 * (year("file_month") - year("pickup_month")) + (
        month("file_month") - month("pickup_month")
    )
    file_row_count = F.sum("raw_rows").over(Window.partitionBy("file_month"))
    return (
        conform(raw)
        .withColumn("pickup_month", month_of("tpep_pickup_datetime"))
        .groupBy("file_month", "pickup_month")
        .agg(
            months_late.alias("months_late"),
            count("*").alias("raw_rows"),
            count_if(rules.accept()).alias("valid_rows"),
        )
        .withColumn("pct_of_file", percent("raw_rows", file_row_count))
    )


def held_back_rows(raw: DataFrame, rules: ValidationRules = DEFAULT_RULES) -> DataFrame:
    """Count late and invalid rows by vendor and store-and-forward status ('held' for Y, 'sent' for N).

    The flag's case, whitespace and character width are normalized; ``respelled_rows`` counts the Y/N flags this
    changed. A null or empty flag is 'missing' and any other value is 'garbled'. A row is late if its pickup
    precedes its file's month.
    """
    flag = col("store_and_fwd_flag")
    normalized_flag = translate(flag, "ynＹＮｙｎ \t\r\n\u3000", "YNYNYN")
    forwarding_status = (
        when(normalized_flag == "Y", "held")
        .when(normalized_flag == "N", "sent")
        .when(normalized_flag != "", "garbled")
        .otherwise("missing")
    )
    return (
        conform(raw)
        .groupBy("vendorid", forwarding_status.alias("forwarding"))
        .agg(
            count("*").alias("raw_rows"),
            count_if(normalized_flag.isin("Y", "N") & (flag != normalized_flag)).alias(
                "respelled_rows"
            ),
            count_if(month_of("tpep_pickup_datetime") < month_of("file_month")).alias(
                "late_rows"
            ),
            count_if(~null_as_false(rules.accept())).alias("invalid_rows"),
        )
    )
