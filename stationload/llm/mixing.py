"""Curriculum data mixing, with source weights that change over the course of training.

A source's schedule linearly interpolates its weights at evenly spaced time steps. The total area
under it determines the source's target word count, and the area up to a given time is its
cumulative demand. Documents are sampled in a random order that repeats each epoch. A document is
scheduled when its source's demand reaches its midpoint, and the total demand of all sources at that
time is its position in the training stream. Only DataFrame functions are used, and neither the
sources nor one source's documents are collected in one place.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    exists,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from stationload.functions.literals import constant
from stationload.functions.names import unused_names
from stationload.llm.columns import (
    bind,
    count_whitespace_words,
    parquet_origin,
    storage_position,
    preceding_sum,
)
from stationload.operators.joins import Lookup, get_shuffle_partitions
from stationload.operators.lineage import materialize, materialize_with_metrics, stage
from stationload.operators.ranking import add_global_row_number

_BUCKETS_PER_PARTITION = 4
# Routes are grouped into sections of 2^8 buckets, so each row only searches a few dozen routes.
_SECTION_BITS = 8
_SAMPLING_KEYS = ["group", "ticket", "salt"]
# Unlike sums of doubles, decimal sums do not depend on the order of addition.
_DECIMAL_TYPE = "decimal(36, 15)"


@dataclass(frozen=True)
class Parameters:
    """Mixing settings: sample `budget` times the corpus word count, up to `max_epochs` per source."""

    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 42


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign `weights` to each `source` round-robin, in code-point order with nulls last."""
    sources = materialize(docs.select("source").distinct())
    numbered, _ = add_global_row_number(sources, [asc_nulls_last("source")], "place")
    schedule_index = ((col("place") - 1) % len(schedules)).cast("int")
    weights = get(constant(schedules, "array<array<double>>"), schedule_index)
    return numbered.select("source", weights.alias("weights"))


def plan_curriculum(
    docs: DataFrame, schedules: DataFrame, parameters: Parameters = Parameters()
) -> DataFrame:
    """Add `size`, `source_size`, `target`, `taken` and `positions` columns, measured in words.

    `schedules` has one row per `source`, with `weights` arrays of equal length (at least two). The
    budget is allocated in proportion to each source's mean weight. A target is capped at
    `max_epochs` times the source's size, and the excess is redistributed. `positions` has one entry
    for each time the document is sampled. Documents are never split, so a source misses its target
    by at most half a document.

    Null is treated as a regular source, and a source without a schedule has target 0. A null or
    blank text has size 0 and is never sampled. Duplicate rows are separate documents, adjacent in
    the sampling order; for Parquet input, they are salted by `storage_position` to spread them
    across tasks. Empty input returns no rows. The result is independent of partitioning and storage
    layout.
    """
    keys = unused_names(docs, wanted=" ".join(_SAMPLING_KEYS))
    keyed = docs.withColumns(
        dict(zip(["size", *keys], _sampling_columns(docs, parameters.seed)))
    )
    return _with_plan(keyed, keys, schedules, parameters).drop(*keys)


def plan_by_id(
    docs: DataFrame, schedules: DataFrame, parameters: Parameters = Parameters()
) -> DataFrame:
    """Like `plan_curriculum`, but keep only `doc_id`. Texts are read once and never shuffled."""
    return _narrow_plan(docs, storage_position(docs), schedules, parameters).drop(
        *_SAMPLING_KEYS, "place"
    )


def training_order(planned: DataFrame) -> DataFrame:
    """Explode the plan into one row per sampled occurrence, globally sorted by `position`."""
    samples = planned.withColumn("position", explode("positions")).drop("positions")
    return samples.orderBy("position", "doc_id")


def mix_documents(
    docs: DataFrame, schedules: DataFrame, parameters: Parameters = Parameters()
) -> DataFrame:
    """Return the documents in `training_order`, including repeats, with only the input columns.

    The plan is computed without the texts, and the training stream is split into spans of equal
    word count, one per shuffle partition. In each epoch, a span covers one contiguous range of each
    source's sampling order. The range bounds, whose number does not grow with the document count,
    route each text directly to its spans, where it is joined to its positions. Texts are therefore
    shuffled only once, unless there are too many sources to broadcast the routing table.
    Non-Parquet input is staged first.
    """
    required = ("doc_id", "text", "source")
    columns = docs.columns
    aliases = [
        name if name in required else f"column_{i}" for i, name in enumerate(columns)
    ]
    docs, n_spans = docs.toDF(*aliases), get_shuffle_partitions(docs.sparkSession)
    if parquet_origin(docs) is None:
        docs = stage(docs)
    origin = parquet_origin(docs)
    row_id = xxhash64(origin["file_path"]).bitwiseXOR(origin["row_index"])
    samples = _explode_epochs(
        _narrow_plan(docs, row_id, schedules, parameters), n_spans
    )

    _, *key_exprs = _sampling_columns(docs, parameters.seed)
    keyed = docs.withColumns({**dict(zip(_SAMPLING_KEYS, key_exprs)), "place": row_id})
    keyed = keyed.withColumn(
        "group", col("group").cast(samples.schema["group"].dataType)
    )
    routed, samples = (
        df.repartitionById(n_spans, col("span"))
        for df in (_route_to_spans(keyed, samples), samples)
    )
    joined = routed.join(samples.hint("merge"), ["span", "ticket", "place"])
    return (
        joined.sortWithinPartitions("position", "doc_id").select(aliases).toDF(*columns)
    )


def _bucket_bits(df: DataFrame) -> int:
    return (
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    ).bit_length()


def _sampling_columns(docs: DataFrame, seed: int) -> list[Column]:
    """Return expressions for a document's word count, followed by its `_SAMPLING_KEYS`."""
    return [
        count_whitespace_words(col("text")),
        struct("source"),
        xxhash64(lit(seed), "doc_id", "text"),
        pmod(F.hash(storage_position(docs)), lit(1 << _bucket_bits(docs))),
    ]


def _narrow_plan(
    docs: DataFrame, row_id: Column, schedules: DataFrame, parameters: Parameters
) -> DataFrame:
    """Return each row's `doc_id`, sampling key and plan, with `row_id` as the tiebreaker `place`."""
    keyed = docs.select("doc_id", row_id, *_sampling_columns(docs, parameters.seed))
    keyed = stage(keyed.toDF("doc_id", "place", "size", *_SAMPLING_KEYS))
    return _with_plan(keyed, _SAMPLING_KEYS, schedules, parameters, ties=["place"])


def _explode_epochs(planned: DataFrame, n_spans: int) -> DataFrame:
    """Return the sampling key, `place`, `epoch`, `position` and `span` of each sampled occurrence."""
    exploded = posexplode("positions").alias("epoch", "position")
    samples = stage(planned.select(*_SAMPLING_KEYS, "place", exploded))
    span_width = (samples.agg(F.max("position")).first()[0] or 0) // n_spans + 1
    return samples.withColumn("span", expr(f"int(position DIV {span_width})"))


def _route_to_spans(keyed: DataFrame, samples: DataFrame) -> DataFrame:
    """Emit each row once for every `span` with a sampled key range that contains it."""
    sort_key = struct("ticket", "salt", "place")
    section = shiftright("ticket", 64 - max(_bucket_bits(keyed) - _SECTION_BITS, 1))
    ranges = samples.groupBy("group", section.alias("section"), "epoch", "span")
    ranges = ranges.agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
    range_list = collect_list(struct("first", "last", "span")).alias("runs")
    routes = Lookup(ranges.groupBy("group", "section").agg(range_list))

    keyed, keyed_samples = (
        df.withColumn("section", section) for df in (keyed, samples)
    )
    joined = routes.join(
        keyed, ["group", "section"], "inner", keyed_samples, row_key=["place"]
    )
    matching = F.filter(
        "runs", lambda bounds: sort_key.between(bounds["first"], bounds["last"])
    )
    return joined.withColumn("span", explode(array_distinct(matching["span"]))).drop(
        "runs"
    )


def _with_plan(
    keyed: DataFrame,
    keys: list[str],
    schedules: DataFrame,
    parameters: Parameters,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add the plan to rows with `doc_id`, `size` and sampling `keys`; `ties` orders duplicates."""
    group_col, (plan_col, offset_col) = keys[0], unused_names(
        keyed, wanted="plan ahead"
    )

    # The `ticket` hash sets a source's sampling order, and its high bits give the bucket (`stretch`).
    # A key covers one document or a subset of its duplicates, so duplicates add few keys to a bucket.
    sizes = stage(
        keyed.groupBy(keys).agg(F.sum("size")).toDF("group", "ticket", "salt", "words")
    )
    sizes = sizes.withColumn("stretch", shiftright("ticket", 64 - _bucket_bits(keyed)))
    buckets = materialize(
        sizes.groupBy("group", "stretch").agg(F.sum("words").alias("words"))
    )
    sources = _with_targets(_source_stats(buckets, schedules), parameters)
    plans = _plans_by_sampling_key(sizes, buckets, sources).toDF(*keys, plan_col)

    # Match the stored key type exactly, so the join needs no cast and the window below no shuffle.
    keyed = keyed.withColumn(
        group_col, col(group_col).cast(plans.schema[group_col].dataType)
    )
    planned = keyed.join(plans.hint("merge"), keys)
    plan, size = col(plan_col), col("size")
    offset_in_key = preceding_sum("size", keys, ["doc_id", "size", *ties])
    planned = planned.withColumn(offset_col, plan["ahead"] + offset_in_key)

    epochs = constant(list(range(parameters.max_epochs)), "array<bigint>")
    first_midpoint = col(offset_col) + size / 2
    midpoints = transform(
        epochs, lambda epoch: epoch * plan["source_size"] + first_midpoint
    )
    midpoints = F.filter(
        midpoints, lambda midpoint: (size > 0) & (midpoint < plan["target"])
    )
    total_rates = _overall_rates(sources)

    def to_position(midpoint: Column) -> Column:
        scheduled_time = _time_at_demand(midpoint, plan["rates"], plan["demand"])
        return bind(scheduled_time, lambda time: floor(_demand_at(time, total_rates)))

    return planned.withColumns(
        {
            "source_size": plan["source_size"],
            "target": plan["target"],
            "taken": size * F.size(midpoints),
            "positions": transform(midpoints, to_position),
        }
    ).drop(plan_col, offset_col)


def _plans_by_sampling_key(
    key_sizes: DataFrame, buckets: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return each key with a struct of its word offset in the source (`ahead`) and source stats."""
    starts = buckets.withColumn("start", preceding_sum("words", ["group"], ["stretch"]))
    starts = starts.drop("words").join(sources.hint("merge"), "group")
    offset = col("start") + preceding_sum(
        "words", ["group", "stretch"], ["ticket", "salt"]
    )
    joined = key_sizes.join(starts.hint("merge"), ["group", "stretch"]).withColumn(
        "ahead", offset
    )
    plan = struct("ahead", "source_size", "target", "rates", "demand")
    return joined.select("group", "ticket", "salt", plan)


def _source_stats(buckets: DataFrame, schedules: DataFrame) -> DataFrame:
    """Validate schedules and return each `group` with its `source_size`, `weights` and `area`."""
    sizes = buckets.groupBy("group").agg(F.sum("words").alias("source_size"))
    weights = col("weights").cast("array<double>")
    schedules = schedules.groupBy(struct("source").alias("group")).agg(
        F.min(weights).alias("weights"),
        (F.min(weights) != F.max(weights)).alias("is_ambiguous"),
    )
    is_invalid = exists("weights", lambda w: w.isNull() | (w < 0) | (w >= math.inf))
    sources, metrics = materialize_with_metrics(
        sizes.join(schedules.hint("merge"), "group", "left"),
        n_faulty=count_if(
            is_invalid | col("is_ambiguous") | (array_size("weights") < 2)
        ),
        lengths=collect_set(array_size("weights")),
    )
    if metrics["n_faulty"] or len(metrics["lengths"]) > 1:
        raise ValueError(
            "Sources need one schedule each, of equally many finite weights from 0"
        )
    area = coalesce(
        try_element_at(_cumulative_integral(col("weights")), lit(-1)), lit(0.0)
    )
    return sources.withColumn("area", area)


def _with_targets(sources: DataFrame, parameters: Parameters) -> DataFrame:
    """Add `target`, the schedule scaled to it as `rates`, and their integral as `demand`.

    Each iteration raises the words per unit of area to redistribute the excess of capped sources.
    """
    limit = col("source_size") * parameters.max_epochs
    area = col("area")
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = (area > 0) & (area * scale >= limit)
        total_words, capped_words, uncapped_area, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, limit).otherwise(0)),
            F.sum(when(~is_capped, area.cast(_DECIMAL_TYPE))),
            count_if(is_capped),
        ).first()
        if n_capped == prev_n_capped or not uncapped_area:
            break
        new_scale = (parameters.budget * total_words - capped_words) / float(
            uncapped_area
        )
        scale = max(scale, new_scale)
        prev_n_capped = n_capped

    rates = transform("weights", lambda weight: weight * try_divide("target", "area"))
    sources = sources.withColumn("target", least(area * scale, limit)).withColumn(
        "rates", rates
    )
    return sources.withColumn("demand", _cumulative_integral(col("rates")))


def _cumulative_integral(rates: Column) -> Column:
    """Return the cumulative trapezoidal integral of a schedule at each of its unit time steps."""

    def integrate_up_to(rate: Column, step: Column) -> Column:
        total = aggregate(F.slice(rates, 1, step + 1), lit(0.0), lambda acc, x: acc + x)
        return total - (rates[0] + rate) / 2

    return transform(rates, integrate_up_to)


def _overall_rates(sources: DataFrame) -> list[float]:
    """Return the total rate across all sources at each time step."""
    rates = sources.select(posexplode("rates").alias("moment", "rate")).groupBy(
        "moment"
    )
    totals = sorted(rates.agg(F.sum(col("rate").cast(_DECIMAL_TYPE))).collect())
    return [float(total) for _, total in totals] or [0.0, 0.0]


def _demand_at(time: Column, rates: list[float]) -> Column:
    """Return the area under a schedule up to `time`."""
    area = lit(0.0)
    for step, (start_rate, end_rate) in enumerate(zip(rates, rates[1:])):
        elapsed = least(greatest(time - step, lit(0.0)), lit(1.0))
        area += elapsed * (start_rate + (end_rate - start_rate) / 2 * elapsed)
    return area


def _time_at_demand(n_words: Column, rates: Column, demand: Column) -> Column:
    """Return the time at which the area under a schedule reaches `n_words`."""

    def solve_in_segment(step: Column) -> Column:
        rate0 = get(rates, step)
        rate1 = get(rates, step + 1)
        remaining = n_words - get(demand, step)
        rate_t = sqrt(
            greatest(rate0 * rate0 + 2 * (rate1 - rate0) * remaining, lit(0.0))
        )
        return step + coalesce(try_divide(2 * remaining, rate0 + rate_t), lit(0.0))

    steps_reached = F.size(F.filter(demand, lambda cumulative: cumulative <= n_words))
    return bind(least(steps_reached, F.size(demand) - 1) - 1, solve_in_segment)
