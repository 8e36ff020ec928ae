"""A second, lenient judgement of rejected deliveries: only a usable time is still required."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.functions import conversions as C
from logflow.operators.routing import (
    MALFORMED,
    REJECTED,
    FanOut,
    FieldCheck,
    Route,
    RouteSet,
    SlotLayout,
    field_checks,
    materialize,
    parse_messages,
    selects,
    slot_layout,
    topic_gate,
)


def _time_check(route: Route, checks: list[FieldCheck]) -> FieldCheck:
    return next(check for check in checks if check.field.name == route.time_output())


def _reason(route: Route, layout: SlotLayout) -> F.Column:
    """Why the route still rejects a delivery that it takes."""
    time = _time_check(route, field_checks(route, layout)).reason()
    return F.when(F.col("folded").isNull(), F.lit(MALFORMED)).otherwise(time) if route.fold_case else time


def _row(route: Route, layout: SlotLayout) -> F.Column:
    """The route's typed row; a value that doesn't convert is null, an absent one has its default."""
    checks = field_checks(route, layout)
    unusable = [check.present & ~check.valid for check in checks]
    values = [F.when(~bad, check.value()).alias(check.field.name) for check, bad in zip(checks, unusable, strict=True)]
    for check, bad in zip(checks, unusable, strict=True):
        if check.converted.extra is not None:
            values.append(F.when(~bad, check.extra_value()).alias(C.extra_column(check.field.kind)[0]))
    return F.struct(*values, C.partition_date(_time_check(route, checks).value()).alias("c_date"))


def _nulled(route: Route, layout: SlotLayout) -> F.Column:
    """How many of the route's fields were present but do not convert."""
    return sum((F.when(check.present & ~check.valid, 1).otherwise(0) for check in field_checks(route, layout)), F.lit(0))


def judge_leniently(rejects: DataFrame, routes: RouteSet, keep: list[str]) -> FanOut:
    """Rejected deliveries under the rules of ``routes``, with every field but the time made optional.

    ``rejects`` has topic, partition, offset, value (text) and the columns ``keep``, which are carried
    along. Adds ``outcome`` (the accepting route or ``rejected``), ``remaining_reason`` and ``nulled``,
    and a typed row for each accepting route.
    """
    layout = slot_layout(routes)
    messages = rejects.select("topic", "partition", "offset", F.col("value").cast("binary").alias("value"), *keep)
    parsed = parse_messages(messages, routes, ["topic", "partition", "offset", *keep])
    verdicts = [F.when(selects(route), F.coalesce(_reason(route, layout), F.lit(""))).alias(f"_verdict_{i}") for i, route in enumerate(routes)]
    judged = materialize(parsed, ["*", topic_gate(routes).alias("_gate"), *verdicts])
    accepted = [F.col("_gate").isNull() & F.coalesce(F.col(f"_verdict_{i}") == "", F.lit(False)) for i in range(len(routes))]
    outcome = F.coalesce(*[F.when(yes, F.lit(route.name)) for yes, route in zip(accepted, routes, strict=True)], F.lit(REJECTED))
    reason = F.when(outcome == REJECTED, F.coalesce("_gate", *[f"_verdict_{i}" for i in range(len(routes))]))
    nulled = F.coalesce(*[F.when(yes, _nulled(route, layout)) for yes, route in zip(accepted, routes, strict=True)])
    rows = [F.when(yes, _row(route, layout)).alias(f"_row_{i}") for i, (yes, route) in enumerate(zip(accepted, routes, strict=True))]
    lead = ["topic", "partition", "offset", *keep]
    columns = [*lead, "value_text", outcome.alias("outcome"), reason.alias("remaining_reason"), nulled.cast("long").alias("nulled"), *rows]
    return FanOut(judged.select(*columns), routes, lead)
