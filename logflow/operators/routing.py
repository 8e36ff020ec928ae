"""Routes as data, and the operators that route, validate and reshape deliveries.

A route takes the deliveries of one topic (exact case), optionally only those whose exact payload key
``messageTypeId`` holds a given JSON string, optionally lowercases the whole payload text first, and
turns the payload into one typed row of declared fields followed by ``c_date``.

Outcome of a delivery, first match wins:

1. its topic has no route: ``unrouted``;
2. null payload, not exactly one JSON object, or a key repeated: rejected, ``malformed_json``;
3. the topic has type-selected routes and ``messageTypeId`` is present but not a JSON string:
   rejected, ``bad_type_key``;
4. no route of the topic selects it (absent or unknown type): ``unrouted``;
5. each selecting route judges it on its own: for a case-folding route, keys equal once lowercased
   give ``malformed_json``; then fields in position order give ``missing:<key>`` (required, absent)
   or ``invalid:<key>`` (present, does not convert). The first accepting route (by name) names the
   outcome; with none, the first selecting route's reason is the reject reason.

All of it is column expressions over one parse of the payload (two on case-folding topics), so a
whole route table is one narrow, shuffle-free projection of the message scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logflow.functions import conversions as C
from logflow.functions.payload import decode_text, field_variant, is_single_object, object_fields, parse_document

TYPE_KEY = "messageTypeId"
REJECTED = "rejected"
UNROUTED = "unrouted"
MALFORMED = "malformed_json"
BAD_TYPE_KEY = "bad_type_key"

ENVELOPE_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp", "timestamp_type"]


@dataclass(frozen=True)
class Field:
    key: str
    kind: str
    required: bool = False
    default_text: str | None = None
    output_name: str | None = None

    @property
    def name(self) -> str:
        return self.output_name or self.key.lower()


@dataclass(frozen=True)
class Route:
    """One topic-to-table flow; ``name`` is also the target table."""

    name: str
    topic: str
    fields: tuple[Field, ...]
    type_value: str | None = None
    fold_case: bool = False
    time_field: str = "c_time"
    table: str | None = None

    @property
    def table_name(self) -> str:
        return self.table or self.name

    def lookup_key(self, f: Field) -> str:
        return f.key.lower() if self.fold_case else f.key

    def output_columns(self) -> list[tuple[str, T.DataType]]:
        cols = [(f.name, C.stored_type(f.kind)) for f in self.fields]
        for f in self.fields:
            extra = C.extra_column(f.kind)
            if extra:
                cols.append(extra)
        cols.append(("c_date", T.StringType()))
        return cols

    def output_schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t) for n, t in self.output_columns()])

    def time_output(self) -> str:
        for f in self.fields:
            if f.key.lower() == self.time_field.lower():
                return f.name
        raise ValueError(f"route {self.name} has no {self.time_field} field")


@dataclass
class RouteSet:
    """The routes in force, ordered by name; several may read one topic."""

    routes: list[Route] = field(default_factory=list)

    def __post_init__(self):
        self.routes = sorted(self.routes, key=lambda r: r.name)
        names = [r.name for r in self.routes]
        if len(names) != len(set(names)):
            raise ValueError("route names must be unique")

    def __iter__(self):
        return iter(self.routes)

    def __len__(self):
        return len(self.routes)

    def by_name(self, name: str) -> Route:
        for r in self.routes:
            if r.name == name:
                return r
        raise KeyError(name)

    def topics(self) -> list[str]:
        return sorted({r.topic for r in self.routes})

    def typed_topics(self) -> list[str]:
        return sorted({r.topic for r in self.routes if r.type_value is not None})

    def fold_topics(self) -> list[str]:
        return sorted({r.topic for r in self.routes if r.fold_case})

    def restrict(self, topics: list[str] | None) -> "RouteSet":
        """Routes of subscribed topics only; routes of other topics never run."""
        if topics is None:
            return self
        keep = set(topics)
        return RouteSet([r for r in self.routes if r.topic in keep])

    def add(self, route: Route) -> "RouteSet":
        return RouteSet(self.routes + [route])


def routes_from_rows(rows) -> RouteSet:
    """Build routes from specification rows (dicts or Rows with the route_fields columns)."""
    grouped: dict[str, list] = {}
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        grouped.setdefault(d["route_name"], []).append(d)
    routes = []
    for name, items in grouped.items():
        by_pos: dict[int, dict] = {}
        for d in items:
            by_pos.setdefault(d["field_position"], d)
        ordered = [by_pos[p] for p in sorted(by_pos)]
        head = dict(ordered[0])
        # Route-level attributes repeat on every row of a route; a null type_value on some rows
        # does not override the type the other rows declare.
        declared_types = sorted({d["type_value"] for d in items if d["type_value"] is not None})
        if len(declared_types) > 1:
            raise ValueError(f"route {name} declares several type values: {declared_types}")
        head["type_value"] = declared_types[0] if declared_types else None
        fields = tuple(
            Field(
                key=d["field_key"],
                kind=d["kind"],
                required=bool(d["required"]),
                default_text=d["default_text"],
                output_name=d["output_name"],
            )
            for d in ordered
        )
        routes.append(
            Route(
                name=name,
                topic=head["topic"],
                type_value=head["type_value"],
                fold_case=bool(head["fold_case"]),
                fields=fields,
            )
        )
    return RouteSet(routes)


def routes_from_spec(spec: DataFrame) -> RouteSet:
    """Compile the route specification table. It is small configuration, so it is read on the driver."""
    rows = spec.collect()
    return routes_from_rows(rows)


# ---------------------------------------------------------------------------------------------
# Expression cache
#
# Building the column expressions of a route set takes thousands of calls into the JVM. The
# expressions only name columns, so one build serves every DataFrame judged under the same routes
# in the same Spark application.

_EXPRESSIONS: dict = {}


def cached_expressions(kind: str, routes: "RouteSet", build, *extra):
    from pyspark import SparkContext

    application = SparkContext._active_spark_context.applicationId
    key = (kind, application, tuple(routes.routes), extra)
    if key not in _EXPRESSIONS:
        if len(_EXPRESSIONS) > 256:
            _EXPRESSIONS.clear()
        _EXPRESSIONS[key] = build()
    return _EXPRESSIONS[key]


# ---------------------------------------------------------------------------------------------
# Parsing


def materialize(df: DataFrame, columns: list | None = None) -> DataFrame:
    """Project ``columns`` (default all) behind a generator, so later filters are not pushed below.

    Catalyst would otherwise substitute an expensive expression (a JSON parse) into every filter
    that references it, evaluating it twice per row. A one-element ``inline`` keeps one evaluation.
    """
    if columns is not None:
        df = df.select(*columns)
    return df.selectExpr("inline(array(struct(*)))")


def may_share_deliveries(a: Route, b: Route) -> bool:
    """True when some delivery could be taken by both routes (same topic, same or no type)."""
    return a.topic == b.topic and (a.type_value is None or b.type_value is None or a.type_value == b.type_value)


def slot_readers(routes: RouteSet) -> dict[tuple[bool, str], list[tuple[Route, str]]]:
    """The (route, kind) pairs that read each (case-folded document, lookup key)."""
    readers: dict[tuple[bool, str], list[tuple[Route, str]]] = {}
    for r in routes:
        for f in r.fields:
            readers.setdefault((r.fold_case, r.lookup_key(f)), []).append((r, f.kind))
    return readers


def field_slots(routes: RouteSet) -> dict[tuple[bool, str], int]:
    """The slot of each (case-folded document, lookup key) that some route reads.

    Keys of one kind share a slot when no delivery is read for both, so a delivery carries about as many
    slots as its own route has fields, however many routes there are.
    """
    slots: dict[tuple[bool, str], int] = {}
    filled: list[tuple[set[str], list[Route]]] = []
    for key, pairs in slot_readers(routes).items():
        kinds, own = {kind for _, kind in pairs}, [r for r, _ in pairs]
        for i, (slot_kinds, others) in enumerate(filled):
            if slot_kinds == kinds and not any(may_share_deliveries(a, b) for a in own for b in others):
                others.extend(own)
                break
        else:
            i = len(filled)
            filled.append((kinds, own))
        slots[key] = i
    return slots


def _own_fields(routes: RouteSet) -> Column:
    """The fields that a delivery's own routes read, as one struct of variants with a member per slot.

    The payload object is walked once for all of them, however many fields and routes there are.
    """
    slots = field_slots(routes)
    names = [f"f{i}" for i in range(len(set(slots.values())))]
    members = ", ".join(f"{name}: variant" for name in names)
    taken = F.lit(None).cast(f"struct<{members}>")
    for topic in routes.topics():
        own = [r for r in routes if r.topic == topic]
        untyped = [r for r in own if r.type_value is None]
        found = _object_fields(untyped, slots, names, members) if untyped else F.lit(None)
        for value in sorted({r.type_value for r in own} - {None}):
            typed = _object_fields([r for r in own if r.type_value in (None, value)], slots, names, members)
            found = F.when(F.col("type_text") == value, typed).otherwise(found)
        taken = F.when(F.col("topic") == topic, found).otherwise(taken)
    return taken


def _object_fields(own: list[Route], slots: dict[tuple[bool, str], int], names: list[str], members: str) -> Column:
    """The slots of routes that take the same deliveries, read from the plain and the case-folded payload."""
    parts = []
    for fold in sorted({r.fold_case for r in own}):
        keys = {slots[(fold, r.lookup_key(f))]: r.lookup_key(f) for r in own if r.fold_case == fold for f in r.fields}
        # Slots of other routes get names of their own; nothing reads what a payload may hold under them.
        wanted = [(keys[i] if i in keys else f"unread {i}") for i in range(len(names))]
        parts.append((keys, object_fields(F.col("folded") if fold else F.col("doc"), wanted).cast(f"struct<{members}>")))
    if len(parts) == 1:
        return parts[0][1]
    read = {i: part[names[i]] for keys, part in parts for i in keys}
    return F.struct(*[read.get(i, F.lit(None).cast("variant")).alias(name) for i, name in enumerate(names)])


def _slot_texts(routes: RouteSet) -> Column:
    """Type tags and string casts of the extracted fields as one struct, once per delivery and slot."""
    kinds: dict[int, set[str]] = {}
    for key, i in field_slots(routes).items():
        kinds.setdefault(i, set()).update(kind for _, kind in slot_readers(routes)[key])
    staged = []
    for i in kinds:
        v = F.col(f"_own.f{i}")
        # A slot read as text only needs to tell absent (null), JSON null and other values apart.
        tag = F.schema_of_variant(v) if kinds[i] != {"text"} else F.when(F.is_variant_null(v), "VOID").when(v.isNotNull(), "ANY")
        staged.append(tag.alias(f"g{i}"))
        staged.append(F.try_variant_get(v, "$", "string").alias(f"s{i}"))
    return F.struct(*staged)


def conversion_slots(routes: RouteSet) -> dict[tuple[int, str], int]:
    """One slot per distinct (field slot, kind): each conversion is computed once per delivery."""
    slots = field_slots(routes)
    conv: dict[tuple[int, str], int] = {}
    for r in routes:
        for f in r.fields:
            conv.setdefault((slots[(r.fold_case, r.lookup_key(f))], f.kind), len(conv))
    return conv


def _judged_fields(routes: RouteSet) -> Column:
    """What judging needs of a delivery's fields, as one struct: type tags (``g``) and conversions (``c``, ``e``).

    One struct is carried from step to step much faster than a hundred columns.
    """
    cols = [F.col(f"_texts.g{i}").alias(f"g{i}") for i in sorted(set(field_slots(routes).values()))]
    for (i, kind), j in conversion_slots(routes).items():
        fv = C.FieldValue(F.col(f"_own.f{i}"), F.col(f"_texts.g{i}"), F.col(f"_texts.s{i}"))
        converted = C.convert(kind, fv)
        cols.append(converted.value.cast(C.stored_type(kind)).alias(f"c{j}"))
        extra = C.extra_column(kind)
        if extra is not None:
            cols.append(converted.extra.cast(extra[1]).alias(f"e{j}"))
    return F.struct(*cols)


def parse_messages(messages: DataFrame, routes: RouteSet, keep: list[str] | None = None) -> DataFrame:
    """Decode and parse each delivery once, and extract the fields its routes read.

    Adds ``value_text`` (UTF-8 with replacement), ``doc`` (wrapped parse of the text), ``folded``
    (wrapped parse of the lowercased text, only on topics read by a case-folding route),
    ``is_object``, ``type_variant`` and ``type_tag`` / ``type_text`` (the exact key
    ``messageTypeId``), and the struct ``_fields``: per field slot the type tag of its value (``g<i>``,
    null when absent) and per conversion the converted value (``c<i>``, ``e<i>``). The values themselves
    are not carried along: copying them from step to step costs more than judging them.
    """
    keep = keep if keep is not None else [c for c in ENVELOPE_COLUMNS if c in messages.columns]
    text = decode_text(F.col("value"))
    base = messages.select(*[F.col(c) for c in keep], text.alias("value_text"))
    fold_topics = routes.fold_topics()
    folded = (
        F.when(F.col("topic").isin(fold_topics), parse_document(F.lower(F.col("value_text"))))
        if fold_topics
        else F.lit(None).cast("variant")
    )
    with_docs = base.select(
        *[F.col(c) for c in keep],
        F.col("value_text"),
        parse_document(F.col("value_text")).alias("doc"),
        folded.alias("folded"),
    )
    parsed = materialize(with_docs)
    type_variant = field_variant(F.col("doc"), TYPE_KEY)
    typed = materialize(
        parsed,
        ["*", is_single_object(F.col("value_text"), F.col("doc")).alias("is_object"), type_variant.alias("type_variant")],
    )
    typed = typed.withColumn("type_tag", F.schema_of_variant(F.col("type_variant"))).withColumn(
        "type_text", F.when(F.col("type_tag") == "STRING", F.try_variant_get(F.col("type_variant"), "$", "string"))
    )
    typed = materialize(typed)
    own = cached_expressions("own_fields", routes, lambda: _own_fields(routes))
    texts = cached_expressions("texts", routes, lambda: _slot_texts(routes))
    fields = cached_expressions("fields", routes, lambda: _judged_fields(routes))
    extracted = typed.select("*", own.alias("_own")).select("*", texts.alias("_texts"))
    return extracted.select("*", fields.alias("_fields")).drop("_own", "_texts")


def spread(scan: DataFrame, least: int = 0) -> DataFrame:
    """A scan's rows over at least ``least`` partitions, rounded up so that each core gets equally many.

    Routing is CPU bound, and a single file can arrive as one partition. A scan that is already wide
    keeps its partitions. Meant for plain scans, whose partitions are known without running a job.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    wanted = cores * max(1, -(-least // cores))
    return scan.repartition(wanted) if scan.rdd.getNumPartitions() < wanted else scan


# ---------------------------------------------------------------------------------------------
# Judging


def selects(route: Route) -> Column:
    """True when the route takes the delivery (topic and, for typed routes, the type string)."""
    cond = F.col("topic") == F.lit(route.topic)
    if route.type_value is not None:
        cond = cond & F.coalesce(F.col("type_text") == F.lit(route.type_value), F.lit(False))
    return cond


@dataclass(frozen=True)
class FieldCheck:
    """One field of a route: the type ``tag`` of its value (null when absent) and its conversion."""

    field: Field
    tag: Column
    converted: C.Converted

    @property
    def present(self) -> Column:
        return self.tag.isNotNull()

    @property
    def json_null(self) -> Column:
        return F.coalesce(self.tag == "VOID", F.lit(False))

    @property
    def valid(self) -> Column:
        """Present and converts (a JSON null converts only for ``text``)."""
        if self.field.kind == "text":
            return self.present & self.converted.ok
        return self.present & ~self.json_null & F.coalesce(self.converted.ok, F.lit(False))

    def reason(self) -> Column:
        key = self.field.key
        missing = F.lit(f"missing:{key}") if self.field.required else F.lit(None).cast("string")
        return F.when(~self.present, missing).when(~self.valid, F.lit(f"invalid:{key}"))

    def value(self) -> Column:
        default = F.lit(self.field.default_text) if self.field.default_text is not None else F.lit(None)
        dtype = C.stored_type(self.field.kind)
        return F.when(~self.present, default.cast(dtype)).otherwise(self.converted.value.cast(dtype))

    def extra_value(self) -> Column | None:
        if self.converted.extra is None:
            return None
        dtype = C.extra_column(self.field.kind)[1]
        return F.when(self.present, self.converted.extra).cast(dtype)


@dataclass(frozen=True)
class SlotLayout:
    """Column numbering of a route set: field slots (``g``) and conversions (``c``, ``e``) in ``_fields``."""

    fields: dict
    conversions: dict


def slot_layout(routes: RouteSet) -> SlotLayout:
    return SlotLayout(field_slots(routes), conversion_slots(routes))


def field_checks(route: Route, layout: SlotLayout) -> list[FieldCheck]:
    """Checks of the route's fields, reading the per-delivery conversion columns."""
    checks = []
    for f in route.fields:
        i = layout.fields[(route.fold_case, route.lookup_key(f))]
        j = layout.conversions[(i, f.kind)]
        value = F.col(f"_fields.c{j}")
        extra = F.col(f"_fields.e{j}") if C.extra_column(f.kind) else None
        checks.append(FieldCheck(f, F.col(f"_fields.g{i}"), C.Converted(value, value.isNotNull(), extra)))
    return checks


def route_reason(route: Route, layout: SlotLayout) -> Column:
    """Reject reason of a delivery the route takes (null when accepted)."""
    doc_ok = F.col("folded").isNotNull() if route.fold_case else F.lit(True)
    reasons = [c.reason() for c in field_checks(route, layout)]
    return F.when(~doc_ok, F.lit(MALFORMED)).otherwise(F.coalesce(*reasons) if reasons else F.lit(None))


def route_named_values(route: Route, layout: SlotLayout) -> list[tuple[str, Column]]:
    """(column name, expression) of the route's output in table order: fields, extras, c_date."""
    checks = field_checks(route, layout)
    cols = [(c.field.name, c.value()) for c in checks]
    for c in checks:
        extra = c.extra_value()
        if extra is not None:
            cols.append((C.extra_column(c.field.kind)[0], extra))
    time_check = next(c for c in checks if c.field.name == route.time_output())
    cols.append(("c_date", C.partition_date(time_check.value())))
    return cols


def route_values(route: Route, layout: SlotLayout) -> list[Column]:
    """Output columns of the route in table order (fields, extra columns, c_date)."""
    return [col.alias(name) for name, col in route_named_values(route, layout)]


def topic_gate(routes: RouteSet) -> Column:
    """Outcome decided before any route judges: unrouted topic, malformed JSON, or bad type key."""
    topics = routes.topics()
    typed = routes.typed_topics()
    tv = F.col("type_variant")
    bad_type = F.col("topic").isin(typed) & tv.isNotNull() & (F.col("type_tag") != "STRING") if typed else F.lit(False)
    return (
        F.when(~F.col("topic").isin(topics), F.lit(UNROUTED))
        .when(~F.coalesce(F.col("is_object"), F.lit(False)), F.lit(MALFORMED))
        .when(bad_type, F.lit(BAD_TYPE_KEY))
    )


def judge(parsed: DataFrame, routes: RouteSet) -> DataFrame:
    """Add ``outcome`` (route name, ``rejected`` or ``unrouted``) and ``reject_reason``.

    Each route's verdict is one column, computed only for deliveries the route takes (empty text for
    accepted, the reason otherwise). The verdicts sit behind a generator, so filters on the outcome
    read them instead of re-running the field checks, and the generated code stays small.
    """
    def build_verdicts():
        layout = slot_layout(routes)
        out = []
        for i, r in enumerate(routes.routes):
            verdict = F.when(selects(r), F.coalesce(route_reason(r, layout), F.lit("")))
            out.append(verdict.alias(f"_verdict_{i}"))
        return [topic_gate(routes).alias("_gate")] + out

    verdicts = cached_expressions("verdicts", routes, build_verdicts)
    staged = materialize(parsed, ["*", *verdicts])
    names = [f"_verdict_{i}" for i in range(len(routes))]
    accepted = F.lit(None).cast("string")
    first_reason = F.lit(None).cast("string")
    for name, r in reversed(list(zip(names, routes.routes))):
        v = F.col(name)
        accepted = F.when(v == "", F.lit(r.name)).otherwise(accepted)
        first_reason = F.when(v.isNotNull(), v).otherwise(first_reason)
    gate = F.col("_gate")
    outcome = (
        F.when(gate == UNROUTED, F.lit(UNROUTED))
        .when(gate.isNotNull(), F.lit(REJECTED))
        .when(accepted.isNotNull(), accepted)
        .when(first_reason.isNotNull(), F.lit(REJECTED))
        .otherwise(F.lit(UNROUTED))
    )
    reason = F.when(outcome == REJECTED, F.coalesce(gate, first_reason))
    return staged.select("*", outcome.alias("outcome"), reason.alias("reject_reason"))


@dataclass
class Routed:
    """Judged deliveries plus the routes that judged them.

    ``df`` holds the envelope, ``value_text``, the parses and field slots, ``outcome`` and
    ``reject_reason``. Route rows, rejects and outcomes are projections of it.
    """

    df: DataFrame
    routes: RouteSet

    def where(self, condition: Column) -> "Routed":
        return Routed(self.df.where(condition), self.routes)

    def with_column(self, name: str, col: Column) -> "Routed":
        return Routed(self.df.withColumn(name, col), self.routes)

    def verdict(self, route_name: str) -> Column:
        """Null when the route does not take the delivery, empty text when it accepts, else the reason."""
        return F.col(f"_verdict_{self.routes.routes.index(self.routes.by_name(route_name))}")

    def accepts(self, route_name: str) -> Column:
        """True when the route accepts the delivery (several routes may accept one delivery)."""
        return F.coalesce(self.verdict(route_name) == "", F.lit(False))

    def takes(self, route_name: str) -> Column:
        return self.verdict(route_name).isNotNull()

    def judged_by(self, route_name: str) -> Column:
        """The route takes the delivery and judges its fields: the payload is one well-formed object
        (after case folding, for a folding route) with a usable type key."""
        route = self.routes.by_name(route_name)
        cond = self.takes(route_name) & F.col("_gate").isNull()
        if route.fold_case:
            cond = cond & F.col("folded").isNotNull()
        return cond

    def field_checks(self, route_name: str) -> list["FieldCheck"]:
        return field_checks(self.routes.by_name(route_name), slot_layout(self.routes))

    def value_of(self, route_name: str, column: str) -> Column:
        return dict(route_named_values(self.routes.by_name(route_name), slot_layout(self.routes)))[column]

    def values(self, route_name: str) -> list[Column]:
        """The route's output columns (fields, extra columns, c_date) as expressions."""
        return cached_expressions(
            "values", self.routes, lambda: route_values(self.routes.by_name(route_name), slot_layout(self.routes)), route_name
        )

    def c_date(self) -> Column:
        """``c_date`` of the accepting route (null for rejected and unrouted deliveries)."""
        return self.accepted_text(lambda r: r.time_output(), C.partition_date)

    def accepted_text(self, column_of, transform=None) -> Column:
        """A text output column of the accepting route, straight from its conversion.

        Valid for string kinds (``time``, ``str``, ``text``), without the default of an absent field.
        """
        layout = slot_layout(self.routes)
        expr = F.lit(None).cast("string")
        for r in reversed(self.routes.routes):
            name = column_of(r)
            f = next(f for f in r.fields if f.name == name)
            text = F.col(f"_fields.c{layout.conversions[(layout.fields[(r.fold_case, r.lookup_key(f))], f.kind)]}")
            expr = F.when(F.col("outcome") == r.name, transform(text) if transform else text).otherwise(expr)
        return expr

    def rows(self, route_name: str, envelope: list[str] | None = None) -> DataFrame:
        """Typed rows of one route, in table column order (optionally led by envelope columns)."""
        lead = [F.col(c) for c in (envelope or [])]
        return self.df.where(self.accepts(route_name)).select(*lead, *self.values(route_name))

    def rejects(self) -> DataFrame:
        """Rejected deliveries with their payload text (original case) and first failing reason."""
        return self.df.where(F.col("outcome") == REJECTED).select(
            "topic", "partition", "offset", F.col("value_text").alias("value"), "reject_reason"
        )

    def outcomes(self, extra: list[str] | None = None) -> DataFrame:
        return self.df.select("topic", "partition", "offset", *(extra or []), "outcome", "reject_reason")

    def fan_out(self, extra: list[str] | None = None) -> "FanOut":
        """A narrow frame for writing every output of the batch: one row struct per route.

        Only what the outputs need is kept (envelope, outcome, reason, the payload text of
        rejects, and each accepting route's typed row), so caching it is cheap.
        """
        lead = ["topic", "partition", "offset"] + list(extra or [])
        cols = [F.col(c) for c in lead] + [
            F.when(F.col("outcome") == REJECTED, F.col("value_text")).alias("value_text"),
            F.col("outcome"),
            F.col("reject_reason"),
        ]
        rows = cached_expressions(
            "fan_out_rows",
            self.routes,
            lambda: [
                F.when(self.accepts(r.name), F.struct(*self.values(r.name))).alias(f"_row_{i}")
                for i, r in enumerate(self.routes.routes)
            ],
        )
        return FanOut(self.df.select(*cols, *rows), self.routes, lead)


def route_messages(messages: DataFrame, routes: RouteSet, extra: list[str] | None = None) -> Routed:
    """Parse and judge deliveries under ``routes``; ``extra`` input columns are carried along."""
    keep = [c for c in ENVELOPE_COLUMNS if c in messages.columns] + list(extra or [])
    return Routed(judge(parse_messages(messages, routes, keep), routes), routes)


def competitors(routes: RouteSet, route_name: str) -> RouteSet:
    """The route plus every route that can take the same deliveries (same topic, same or no type)."""
    route = routes.by_name(route_name)
    return RouteSet([r for r in routes if may_share_deliveries(r, route)])


def route_one(messages: DataFrame, routes: RouteSet, route_name: str) -> Routed:
    """Judge only what one route's table needs: its topic, and the routes competing for its deliveries.

    Outcomes of the deliveries the route takes equal those of full routing; deliveries of other
    types are left to their own routes (they come out unrouted here).
    """
    route = routes.by_name(route_name)
    return route_messages(messages.where(F.col("topic") == route.topic), competitors(routes, route_name))


def load_route(messages: DataFrame, routes: RouteSet, route_name: str, envelope: list[str] | None = None) -> DataFrame:
    """Accepted rows of one route, reading only its topic's deliveries."""
    return route_one(messages, routes, route_name).rows(route_name, envelope)


@dataclass
class FanOut:
    """Per delivery: outcome, reason, reject text and each accepting route's row (see Routed.fan_out)."""

    df: DataFrame
    routes: RouteSet
    lead: list[str]

    def rows(self, route_name: str) -> DataFrame:
        route = self.routes.by_name(route_name)
        row = f"_row_{self.routes.routes.index(route)}"
        return self.df.where((F.col("topic") == route.topic) & F.col(row).isNotNull()).select(f"{row}.*")

    def rejects(self) -> DataFrame:
        return self.df.where(F.col("outcome") == REJECTED).select(
            "topic", "partition", "offset", F.col("value_text").alias("value"), "reject_reason"
        )

    def outcomes(self, extra: list[str] | None = None) -> DataFrame:
        return self.df.select("topic", "partition", "offset", *(extra or []), "outcome", "reject_reason")

    def where(self, condition: Column) -> "FanOut":
        return FanOut(self.df.where(condition), self.routes, self.lead)
