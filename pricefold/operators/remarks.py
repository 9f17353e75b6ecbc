"""Model-assisted unit extraction from free-text price remarks.

Remark texts repeat across many rows, so prompts are built once per distinct
text and a model is called once per distinct prompt (inside ``mapInArrow``
with an injected ``model(prompt) -> reply`` callable); replies are joined back
to every remark. Replies are validated with Spark's variant functions so that
a number where a string belongs is caught (a typed JSON read would silently
turn it into a string).
"""

from __future__ import annotations

import json
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricefold.functions.text import key, ustrip
from pricefold.session import ship_code_with_tasks
from pricefold.sources.arrow import arrow_schema

ship_code_with_tasks()

# The default prompt; {{schema}} and {{input}} are replaced per remark. Jobs take another one as an argument.
PROMPT_TEMPLATE = """Read the price note at the end and say in which currency unit and per which weight unit prices are quoted.
Put the units that hold for the whole note under "default", and under "commodities" one entry for each commodity the note names.
Leave a unit empty where the note gives none. Answer with one JSON object of this shape and nothing else:
{{schema}}

Note: {{input}}"""

_UNITS = {"type": "object", "properties": {"weight": {"type": "string"}, "price": {"type": "string"}}, "required": ["weight", "price"]}
# JSON schema of the expected reply: a default unit pair and one pair per commodity.
RESPONSE_SCHEMA = {
    "type": "object",
    "properties": {"default": _UNITS, "commodities": {"type": "object", "additionalProperties": _UNITS}},
    "required": ["default", "commodities"],
}

UNIT_PAIR = T.StructType([T.StructField("weight", T.StringType()), T.StructField("price", T.StringType())])
REPLY_TYPE = T.StructType(
    [T.StructField("default", UNIT_PAIR), T.StructField("commodities", T.MapType(T.StringType(), UNIT_PAIR))]
)


def schema_text(schema: dict = RESPONSE_SCHEMA) -> str:
    """The schema as indented JSON, as it appears in the prompt."""
    return json.dumps(schema, indent=2)


def render_prompt(remark: Column, template: str = PROMPT_TEMPLATE, schema: dict = RESPONSE_SCHEMA) -> Column:
    """Template with {{schema}} replaced first, then {{input}} replaced by the stripped remark."""
    with_schema = template.replace("{{schema}}", schema_text(schema))
    return F.replace(F.lit(with_schema), F.lit("{{input}}"), ustrip(remark))


def distinct_prompts(remarks: DataFrame, template: str = PROMPT_TEMPLATE, schema: dict = RESPONSE_SCHEMA) -> DataFrame:
    """One prompt per distinct remark text, with how many rows carry it."""
    g = remarks.groupBy(F.col("remarks").alias("remark_text")).agg(F.count(F.lit(1)).alias("remarks"))
    return g.select("remark_text", render_prompt(F.col("remark_text"), template, schema).alias("prompt"), "remarks")


Model = Callable[[str], str]


def chat_completion_model(endpoint: str, model: str, headers: dict | None = None, timeout: float = 60.0) -> Model:
    """A model callable for a chat-completions HTTP endpoint: the prompt as the system message,
    JSON mode and temperature 0, returning the first choice's message text.

    Credentials go in ``headers`` (read them from your secret store); none are kept here.
    """
    import urllib.request

    def call(prompt: str) -> str:
        body = json.dumps({
            "model": model,
            "temperature": 0,
            "stream": False,
            "response_format": {"type": "json_object"},
            "messages": [{"role": "system", "content": prompt}],
        }).encode()
        req = urllib.request.Request(endpoint, data=body, method="POST",
                                     headers={"Content-Type": "application/json", **(headers or {})})
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return json.loads(resp.read())["choices"][0]["message"]["content"]

    return call


def call_model(prompts: DataFrame, model: Model, partitions: int | None = None) -> DataFrame:
    """``reply`` (or ``error``) for every prompt row, one model call per row.

    Prompts are dealt over ``partitions`` tasks, by default one for each task slot of the cluster.
    """
    src = prompts.repartition(partitions or prompts.sparkSession.sparkContext.defaultParallelism)
    schema = T.StructType(list(src.schema.fields) + [T.StructField("reply", T.StringType()), T.StructField("error", T.StringType())])
    out_schema = arrow_schema(schema)

    def run(batches):
        for batch in (b.slice(i, 32) for b in batches for i in range(0, b.num_rows, 32)):
            cols = {n: batch.column(n).to_pylist() for n in batch.schema.names}
            out = {n: list(v) for n, v in cols.items()}
            out["reply"], out["error"] = [], []
            for p in cols["prompt"]:
                try:
                    out["reply"].append(model(p))
                    out["error"].append(None)
                except Exception as e:  # one failed call must not fail the batch
                    out["reply"].append(None)
                    out["error"].append(f"{type(e).__name__}: {e}")
            yield pa.RecordBatch.from_pydict(out, schema=out_schema)

    return src.mapInArrow(run, schema)


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_object(v: Column) -> Column:
    return F.coalesce(_kind(v).startswith("OBJECT"), F.lit(False))


def _is_pair(v: Column) -> Column:
    """A JSON object whose weight and price are strings."""
    w = F.try_variant_get(v, "$.weight", "variant")
    p = F.try_variant_get(v, "$.price", "variant")
    return _is_object(v) & F.coalesce((_kind(w) == "STRING") & (_kind(p) == "STRING"), F.lit(False))


def validate_replies(df: DataFrame, reply_col: str = "reply") -> DataFrame:
    """Adds ``valid``, ``error`` (first problem) and the parsed ``parsed`` reply struct (null when invalid).

    Of a key that a reply repeats, the last value counts, as in most JSON readers; the session is set to that.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The JSON reader stops after the first value, so text after the object would
    # pass unnoticed; inside an array any extra content is a syntax error.
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(reply_col), F.lit("]")))
    single = F.coalesce(F.array_size(F.try_variant_get(wrapped, "$", "array<variant>")) == 1, F.lit(False))
    v = F.when(single, F.try_variant_get(wrapped, "$[0]", "variant"))
    d = F.try_variant_get(v, "$.default", "variant")
    c = F.try_variant_get(v, "$.commodities", "variant")
    entries = F.try_variant_get(v, "$.commodities", "map<string,variant>")
    commodities_ok = _is_object(c) & F.coalesce(F.forall(F.map_values(entries), _is_pair), F.lit(False))
    error = (
        F.when(F.col(reply_col).isNull(), "null_reply")
        .when(v.isNull() | ~_is_object(v), "bad_json")
        .when(d.isNull(), "no_default")
        .when(c.isNull(), "no_commodities")
        .when(~_is_pair(d) | ~commodities_ok, "bad_type")
    )
    parsed = F.when(error.isNull(), F.try_variant_get(v, "$", REPLY_TYPE.simpleString()))
    return df.withColumn("error", error).withColumn("valid", F.col("error").isNull()).withColumn("parsed", parsed)


def _own_or_default(own: Column, default: Column) -> Column:
    return F.when(own.isNull() | (own == ""), default).otherwise(own)


def commodity_units(validated: DataFrame, id_col: str = "remark_id") -> DataFrame:
    """Per remark and commodity, its own weight and price unit, else the remark's default."""
    v = validated.where("valid").select(id_col, "parsed.default", F.explode("parsed.commodities").alias("commodity", "u"))
    units = [_own_or_default(F.col(f"u.{field}"), F.col(f"default.{field}")).alias(field) for field in ("weight", "price")]
    return v.select(id_col, "commodity", *units)


def stated_units(parsed: Column, product_key: Column) -> Column:
    """``struct(weight, price)`` that a parsed reply states for a product.

    Of the commodities that the product's key equals or continues after a space, the longest counts; of
    equal keys the first by code point. Without one, and for fields it leaves blank, the reply's default holds.
    """

    def covers(entry: Column) -> Column:
        name = key(entry["key"])
        return F.coalesce((product_key == name) | product_key.startswith(F.concat(name, F.lit(" "))), F.lit(False))

    fits = F.filter(F.map_entries(parsed["commodities"]), covers)
    ranked = F.transform(fits, lambda e: F.struct((-F.length(key(e["key"]))).alias("order"), e["key"].alias("name"), e["value"].alias("units")))
    own, default = F.array_min(ranked)["units"], parsed["default"]
    return F.struct(*(_own_or_default(own[field], default[field]).alias(field) for field in ("weight", "price")))
