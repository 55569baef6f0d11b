"""Find personal data by form, and further identifiers by the words before them.

Emails, IP addresses, card and phone numbers are found by their form.  They, and
long hexadecimal secrets, seed a search for identifiers of other forms: the
words that stand before an identifier are patterns, and patterns and identifiers
form a graph.  A pattern is trusted by the share of its identifiers that are
known; an unknown identifier is trusted by its patterns.  A few rounds spread
that trust, each as two aggregations, and identifiers behind patterns of high
confidence are reported as kind ``id``.

Everything is DataFrame expressions.  A text is read once; what moves afterwards
are the identifiers found and the words before them.

The expressions never back up over text they have read, so long runs of letters
or digits take time in proportion to their length.

Defined results: NULL and empty texts hold nothing.  Repeated rows each get
their spans.  Starts and ends are in characters, the end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.session import new_run_folder

_NAME = r"[A-Za-z0-9._%+-]"
#: A form per kind; matches that fail the kind's test are dropped.
FORMS = {
    "email": rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Cheap tests that a text without such a match fails; ``digit`` stands for any digit in it.
HINTS = {
    "email": "contains(text, '@')",
    "ip": r"digit AND text RLIKE '[0-9]\\.[0-9]++\\.[0-9]'",
    "card": "digit AND text RLIKE '[0-9](?:[ -]?[0-9]){12}'",
    "phone": "digit AND contains(text, '+')",
    "id": "digit",
}
#: Any other token with a digit may identify someone; inner hyphens, dots, slashes and underscores belong to it.
IDENTIFIER = (
    r"(?<![A-Za-z0-9])(?<![A-Za-z0-9][-./_])(?=(?:[A-Za-z]++[-./_])*+[A-Za-z]*+[0-9])"
    r"[A-Za-z0-9]++(?:[-./_][A-Za-z0-9]++)*+"
)
#: Places are summed up within blocks of matches first, so that the time grows with their number and not its square.
BLOCK = 64
SECRET = r"^(?:[0-9a-f]{32,}|[0-9A-F]{32,})$"
SPANS = "array<struct<start:int,end:int,value:string,before:string>>"


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the checksum of card numbers."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i + 1, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 1, digit).otherwise(twice - F.when(twice > 9, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_like(p, F.lit("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")))
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def spans_of(text: Column, form: str) -> Column:
    """Leftmost matches of ``form`` with their places and the 60 characters before each.

    The text between the matches gives the places: each match starts after everything
    that was split off before it.
    """
    pairs = F.arrays_zip(
        F.split(text, form, -1).alias("gap"), F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("value")
    )

    none = F.array().cast(SPANS)

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"),
                        F.right(pair["gap"], F.lit(60)).alias("before"))
        return F.when(pair["value"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))
        )

    def in_blocks(pairs: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(pairs), F.lit(BLOCK))
        empty = F.struct(F.lit(0).alias("at"), none.alias("spans"))
        return F.transform(starts, lambda at: F.aggregate(F.slice(pairs, at, F.lit(BLOCK)), empty, add))

    def with_offsets(blocks: Column) -> Column:
        ends = F.aggregate(blocks, F.array(F.lit(0)), lambda ends, b: F.concat(ends, F.array(F.element_at(ends, -1) + b["at"])))
        return F.arrays_zip(blocks.alias("block"), ends.alias("offset"))

    def moved(block: Column) -> Column:
        return F.transform(block["block"]["spans"], lambda s: F.struct(
            (s["start"] + block["offset"]).alias("start"), (s["end"] + block["offset"]).alias("end"), s["value"].alias("value"), s["before"].alias("before")
        ))

    # A lambda's argument is computed once, however often it is used.
    once = lambda value, use: F.transform(F.array(value), use)[0]
    blocks = once(once(pairs, in_blocks), with_offsets)
    return F.flatten(F.transform(F.filter(blocks, lambda b: b["block"].isNotNull()), moved))


def _hinted_spans(kind: str) -> Column:
    """Valid spans of one kind in the column text, looked for only where the kind's hint holds."""
    found = F.filter(spans_of(F.col("text"), FORMS.get(kind, IDENTIFIER)), lambda s: _valid(kind, s["value"]))
    return F.when(F.expr(HINTS[kind]), found).otherwise(F.array().cast(SPANS)).alias(kind)


def _places(kind: str) -> Column:
    """The spans in the column named ``kind``, as kind, start and end."""
    return F.transform(kind, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _patterns(before: Column) -> Column:
    """The last one, two and three words before an identifier, digits as 0."""
    words = F.split(F.trim(F.regexp_replace(F.lower(before), "[0-9]+", "0")), r"\s+")
    last = [F.array_join(F.slice(words, F.size(words) - n + 1, F.lit(n)), " ") for n in (1, 2, 3)]
    return F.array_distinct(F.array(*[F.when(F.size(words) >= n, p) for n, p in zip((1, 2, 3), last)]))


def confident_patterns(mentions: DataFrame, rounds: int = 3, confidence: float = 0.8, support: int = 5) -> DataFrame:
    """Patterns before identifiers that are nearly always known or trusted.

    ``mentions`` has the columns pattern, value and known.  A pattern needs
    ``support`` distinct identifiers.
    """
    edges = mentions.where("pattern IS NOT NULL AND pattern <> ''").groupBy("pattern", "value").agg(F.max("known").alias("known"))
    spark, folder = edges.sparkSession, new_run_folder(edges.sparkSession, "patterns")
    edges.write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    trust = edges.where("known").select("value", F.lit(1.0).alias("trust")).distinct()
    for turn in range(rounds):
        patterns = (
            edges.join(trust, "value", "left").groupBy("pattern")
            .agg(F.avg(F.coalesce("trust", F.lit(0.0))).alias("share"), F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= support).select("pattern", F.when(F.col("share") >= confidence, F.col("share")).otherwise(0.0).alias("share"))
        )
        patterns.write.parquet(f"{folder}/patterns-{turn}")
        patterns = spark.read.parquet(f"{folder}/patterns-{turn}")
        # The mean over its patterns keeps small numbers, which stand behind all sorts of words, from spreading trust.
        trust = (
            edges.join(patterns, "pattern", "left").groupBy("value")
            .agg(F.greatest(F.max(F.col("known").cast("double")), F.avg("share")).alias("trust")).where("trust > 0")
        )
    return patterns.where("share > 0").select("pattern")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, text_hash and spans (kind, start, end) in order of kind and start.

    ``text_hash`` tells rows with the same id apart.
    """
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "identifiers")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts.withColumn("digit", F.regexp_like("text", F.lit("[0-9]"))).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), *map(_hinted_spans, HINTS)
    ).write.parquet(folder)
    rows = spark.read.parquet(folder)

    kinds = list(FORMS)
    known = F.flatten(F.array(*kinds))
    others = F.filter("id", lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    seeds = rows.select(F.explode(known).alias("s"), F.lit(True).alias("known"))
    open_ids = (
        rows.where(F.size("id") > 0).select("doc_id", "text_hash", F.explode(others).alias("s"))
        .withColumn("known", F.regexp_like("s.value", F.lit(SECRET)))
    )
    mentions = seeds.unionByName(open_ids.select("s", "known")).select(
        F.explode(_patterns(F.col("s.before"))).alias("pattern"), F.col("s.value").alias("value"), "known"
    )
    behind = open_ids.select("doc_id", "text_hash", "s.start", "s.end", F.explode(_patterns(F.col("s.before"))).alias("pattern"))
    discovered = (
        behind.join(confident_patterns(mentions), "pattern", "left_semi").groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct(F.lit("id").alias("kind"), "start", "end")).alias("more"))
    )
    base = F.concat(*map(_places, kinds))
    same = (F.col("d.doc_id").eqNullSafe(F.col("m.doc_id"))) & (F.col("d.text_hash") == F.col("m.text_hash"))
    return (
        rows.select("doc_id", "text_hash", base.alias("base")).alias("d").join(discovered.alias("m"), same, "left")
        .select("d.doc_id", "d.text_hash", "base", F.when(F.col("more").isNull(), F.col("base"))
                .otherwise(F.concat("base", F.array_sort("more"))).alias("spans"))
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def add(state: Column, s: Column) -> Column:
        masked = F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit("["), s["kind"], F.lit("]"))
        return F.when(s["start"] < state["at"], F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["out"].alias("out"))).otherwise(
            F.struct(s["end"].alias("at"), masked.alias("out"))
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    whole = F.aggregate(ordered, start, add, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
