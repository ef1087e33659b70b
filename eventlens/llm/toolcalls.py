"""Tool calls in chats: linked with their results, checked, put in order and
written as canonical JSON.  DataFrame functions only.

Input is one row per message: ``conv_id``, ``turn``, ``role``, ``text``,
``tool_calls`` (array of ``id``, ``name``, ``arguments`` as JSON text, and
``needs``, the ids of calls whose results it uses) and, for a tool's answer,
``tool_call_id``.  ``tools`` has one row per tool: ``name`` and ``parameters``
(array of ``name``, JSON ``type`` and ``required``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import checkpointed

#: Joins between two looks at whether anything still moves.
STEPS = 4
MESSAGES = (
    "conv_id bigint, turn bigint, role string, text string, "
    "tool_calls array<struct<id: string, name: string, arguments: string, needs: array<string>>>, tool_call_id string"
)
TOOLS = "name string, parameters array<struct<name: string, type: string, required: boolean>>"


def problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments, a variant, by its tool's
    parameters: an array of texts, empty if nothing is.

    Null parameters mean that there is no such tool.  Arguments must be one JSON
    object; an integer is a number, too, and null counts as missing.
    """
    given = F.coalesce(F.try_variant_get(arguments, "$", "map<string,variant>"), F.create_map().cast("map<string,variant>"))
    given = F.map_filter(given, lambda _, v: ~F.coalesce(F.is_variant_null(v), F.lit(True)))
    is_object = F.coalesce(F.schema_of_variant(arguments).startswith("OBJECT"), F.lit(False))

    def fits(value: Column, kind: Column) -> Column:
        found = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
        whole = (found == "BIGINT") | F.schema_of_variant(value).endswith(",0)")
        return (
            F.when(kind == "integer", whole)
            .when(kind == "number", whole | found.isin("DECIMAL", "DOUBLE", "FLOAT"))
            .otherwise(found == F.upper(kind))
        )

    absent = F.filter(parameters, lambda p: p["required"] & ~F.map_contains_key(given, p["name"]))
    wrong = F.filter(parameters, lambda p: F.map_contains_key(given, p["name"]) & ~fits(F.element_at(given, p["name"]), p["type"]))
    names = F.transform(parameters, lambda p: p["name"])
    listed = F.concat(
        F.transform(absent, lambda p: F.concat(F.lit("missing "), p["name"])),
        F.transform(wrong, lambda p: F.concat(p["name"], F.lit(" is not of type "), p["type"])),
        F.transform(F.array_sort(F.array_except(F.map_keys(given), names)), lambda k: F.concat(F.lit("unknown "), k)),
    )
    return (
        F.when(parameters.isNull(), F.array(F.lit("no such tool")))
        .when(~is_object, F.array(F.lit("arguments are not a JSON object")))
        .otherwise(listed)
    )


def in_order(calls: DataFrame) -> DataFrame:
    """``calls`` (``conv_id``, ``call_id``, ``turn``, ``needs``) with ``at``,
    the turn that a call is placed in, ``step`` within it, and ``circular``.

    A call stays in its own turn unless a call that it needs comes as late or
    later; then it follows that one.  Only such calls cause further rounds, of
    ``STEPS`` joins each, as many as the longest chain out of order is long.  A
    chain without a circle comes to rest after no more rounds than calls of its
    conversation have moved.  What still moves after that needs a circle: it is
    marked and left where it is.
    """
    placed = calls.withColumns({"at": F.col("turn"), "step": F.lit(0), "circular": F.lit(False), "moved": F.lit(0)})
    needs = calls.select("conv_id", "call_id", F.explode("needs").alias("need")).distinct()
    if needs.isEmpty():
        return placed.drop("moved")
    needs, turn, look = checkpointed(needs), 0, STEPS
    while True:
        for _ in range(STEPS):
            turn += 1
            placed = _moved(placed, needs, turn)
        placed = checkpointed(placed)
        if placed.where(F.col("moved") == turn).isEmpty():
            return placed.drop("moved")
        if turn >= look:
            counts = placed.where("moved > 0").groupBy("conv_id").agg(F.count("*").alias("movers")).where(2 * F.col("movers") <= turn)
            circular = F.col("circular") | F.coalesce(F.col("moved") > F.col("movers"), F.lit(False))
            placed = checkpointed(placed.join(counts, "conv_id", "left").withColumn("circular", circular).drop("movers"))
            look = 2 * turn


def _moved(placed: DataFrame, needs: DataFrame, turn: int) -> DataFrame:
    """Calls put behind those that they need, as these are placed now."""
    before = placed.select("conv_id", F.col("call_id").alias("need"), F.struct("at", (F.col("step") + 1).alias("step")).alias("after"))
    after = needs.join(before, ["conv_id", "need"]).groupBy("conv_id", "call_id").agg(F.max("after").alias("after"))
    now = F.struct("at", "step")
    moves = F.coalesce((F.col("after") > now) & ~F.col("circular"), F.lit(False))
    joined = placed.join(after, ["conv_id", "call_id"], "left").withColumn("moves", moves)
    to = F.when(F.col("moves"), F.col("after")).otherwise(now)
    joined = joined.withColumns({"to": to, "moved": F.when(F.col("moves"), turn).otherwise(F.col("moved"))})
    return joined.withColumns({"at": F.col("to.at"), "step": F.col("to.step")}).drop("after", "moves", "to")


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per message text, call and result.

    ``at``, ``step``, ``part`` and ``call_id`` order a conversation's rows: a
    message, then its calls, each before its result and after the results it
    needs.  ``kind`` is ``message``, ``call`` or ``result``; ``json`` holds the
    row as JSON without blanks, keys sorted.  ``problems`` lists, for a call,
    what is wrong with its arguments, ``unanswered``, ``repeated id`` (only the
    first call of an id gets results) and ``circular``; for a result, ``no such
    call``.  Calls without an id are kept and unanswered; rows with a null
    ``conv_id`` form a conversation of their own that links nothing.  All
    results of one call are kept.
    """
    called = messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("place", "call"))
    called = called.select("conv_id", "turn", "place", F.col("call.id").alias("call_id"), "call.name", "call.arguments", "call.needs")
    called = checkpointed(called.withColumn("row", F.monotonically_increasing_id()))
    first = called.where("conv_id is not null and call_id is not null").groupBy("conv_id", "call_id").agg(F.min_by("row", F.struct("turn", "place", "row")).alias("row"))
    owners = called.join(first.select("row"), "row", "left_semi")
    ordered = checkpointed(in_order(owners.select("row", "conv_id", "call_id", "turn", "needs")).select("row", "conv_id", "call_id", "at", "step", "circular"))

    answers = messages.where("tool_call_id is not null").select("conv_id", "turn", F.col("tool_call_id").alias("call_id"), "text")
    slots = ordered.select("conv_id", "call_id", "at", "step")
    results = answers.join(slots.hint("shuffle_hash"), ["conv_id", "call_id"], "left")
    answered = answers.select("conv_id", "call_id").distinct().join(slots, ["conv_id", "call_id"]).select("conv_id", "call_id", F.lit(True).alias("answered"))

    parsed = F.try_parse_json("arguments")
    said = lambda condition, what: F.when(condition, F.array(F.lit(what))).otherwise(F.array().cast("array<string>"))
    known = tools.groupBy("name").agg(F.first("parameters").alias("parameters"))
    calls = (
        called.join(known, "name", "left")
        .join(ordered.select("row", "at", "step", "circular"), "row", "left")
        .join(answered, ["conv_id", "call_id"], "left")
        .withColumn("parsed", parsed)
    )
    repeated = F.col("at").isNull() & F.col("call_id").isNotNull() & F.col("conv_id").isNotNull()
    wrong = F.concat(
        problems(F.col("parsed"), F.col("parameters")),
        said(repeated, "repeated id"),
        said(~repeated & F.col("answered").isNull(), "unanswered"),
        said(F.coalesce("circular", F.lit(False)), "circular"),
    )
    line = lambda *fields: F.to_json(F.struct(*fields))
    nothing = F.array().cast("array<string>")
    texts = messages.where("tool_call_id is null and text is not null").select(
        "conv_id", F.col("turn").alias("at"), F.lit(0).alias("step"), F.lit(0).alias("part"), F.lit(None).cast("string").alias("call_id"),
        F.lit("message").alias("kind"), nothing.alias("problems"), line(F.col("text").alias("content"), "role").alias("json"),
    )
    call_rows = calls.select(
        "conv_id", F.coalesce("at", "turn").alias("at"), F.coalesce("step", F.lit(0)).alias("step"), F.lit(1).alias("part"), "call_id",
        F.lit("call").alias("kind"), wrong.alias("problems"),
        line(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name").alias("json"),
    )
    result_rows = results.select(
        "conv_id", F.coalesce("at", "turn").alias("at"), F.coalesce("step", F.lit(0)).alias("step"), F.lit(2).alias("part"), "call_id",
        F.lit("result").alias("kind"), said(F.col("at").isNull(), "no such call").alias("problems"),
        line(F.col("text").alias("content"), F.lit("tool").alias("role"), F.col("call_id").alias("tool_call_id")).alias("json"),
    )
    return texts.unionByName(call_rows).unionByName(result_rows)
