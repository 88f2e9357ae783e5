"""Finding credentials in texts, also those that only their surroundings give away.

Three patterns are certain by themselves: values assigned to a telling name,
access identifiers and long hexadecimal strings.  Two more are weak: an opaque
token may be a secret or a product number, and an address may be harmless.  An
interval join links them to their complements beside them: an opaque token counts when an
access identifier or an address stands within the same scope, an address when
a certain credential does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.llm.frames import staged, text_of


@dataclass(frozen=True)
class Part:
    """A kind of text part: its pattern, and the group whose text must match ``value`` from start to end."""

    name: str
    pattern: str
    group: int
    value: str
    complements: tuple[str, ...] = ()


#: In the order in which parts that begin at the same place are listed.
PARTS = (
    Part("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, r"(?s).{8,}"),
    Part("access", r"AKIA[A-Z0-9]+", 0, r".{16,}"),
    Part("hex", r"[0-9a-f]{32,}", 0, r".+"),
    Part("opaque", r"[A-Za-z0-9+/_=-]{20,}", 0, r"(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z]).+", ("access", "address")),
    Part("address", r"""[a-z]{2,9}://[^\x00-\x20"'<>]+|[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?::[0-9]{2,5})?""", 0, r".+",
         ("assign", "access", "hex")),
)
_NAMES = [part.name for part in PARTS]
_CERTAIN = [part.name for part in PARTS if not part.complements]


def _matches(text: Column, part: Part) -> Column:
    """For every match: characters between the last match and it, its length, and whether its value is accepted."""
    pattern = F.lit(part.pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, part.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(part.group)), lambda value: value.rlike(f"^{part.value}$")).alias("valid"))
    return F.when(text.rlike(part.pattern), F.transform(found, lambda match: F.struct(
        F.lit(_NAMES.index(part.name)).alias("kind"), match["gap"].alias("gap"), match["size"].alias("size"),
        match["valid"].alias("valid"))))


def find_secrets(docs: DataFrame, scope: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key of each row with ``spans``: kind, start and end of each credential, in order of place.

    Places count characters from 0, ends are exclusive.  Weak parts are in the
    list if a complement begins or ends within ``scope`` characters of them
    without overlapping them, and no certain part overlaps them.  Null and empty texts have no spans; rows
    repeated whole are each listed.
    """
    rows = staged(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
        *(_matches(text_of(text), part).alias(part.name) for part in PARTS)))
    before = Window.partitionBy("row", "kind").orderBy("number")
    places = rows.select("row", F.explode(F.array_compact(F.array(*_NAMES))).alias("matches")).select(
        "row", F.posexplode("matches").alias("number", "match")).select("row", "number", "match.*").where("size is not null")
    end = F.sum(F.col("gap") + F.col("size")).over(before)
    parts = staged(places.select("row", "kind", (end - F.col("size")).alias("start"), end.alias("end"), "valid")
                   .where("valid").drop("valid"))

    found = parts.where(F.col("kind").isin([_NAMES.index(name) for name in _CERTAIN]))
    near = _by_cell(parts, scope, scope)
    weak = _by_cell(parts, scope, 0)
    close = (F.col("a.start") < F.col("b.end") + scope) & (F.col("b.start") < F.col("a.end") + scope)
    over = (F.col("a.start") < F.col("b.end")) & (F.col("b.start") < F.col("a.end"))
    same = (F.col("a.row") == F.col("b.row")) & (F.col("a.cell") == F.col("b.cell"))
    long_cells = _by_cell(found, scope, 0).alias("b")
    for part in PARTS:
        if part.complements:
            others = near.where(F.col("kind").isin([_NAMES.index(name) for name in part.complements])).alias("b")
            linked = weak.where(F.col("kind") == _NAMES.index(part.name)).alias("a").join(others, same & close & ~over, "left_semi")
            linked = linked.drop("cell").distinct()
            covered = _by_cell(linked, scope, 0).alias("a").join(long_cells, same & over, "left_semi")
            found = found.union(linked.join(covered.drop("cell").distinct(), ["row", "kind", "start", "end"], "left_anti"))

    name = F.element_at(F.array(*map(F.lit, _NAMES)), F.col("kind") + 1)
    spans = found.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", name.alias("name")))).alias("spans"))
    in_order = F.transform(F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)), lambda span: F.struct(
        span["name"].alias("kind"), span["start"].alias("start"), span["end"].alias("end")))
    return rows.select("row", "key").join(spans, "row", "left").select(F.col("key").alias(key), in_order.alias("spans"))


def _by_cell(parts: DataFrame, scope: int, reach: int) -> DataFrame:
    """The parts once for each stretch of ``scope`` characters that they touch or come within ``reach`` of."""
    first, last = F.floor((F.col("start") - reach) / scope), F.floor((F.col("end") + reach) / scope)
    return parts.withColumn("cell", F.explode(F.sequence(first, last)))


def describe_spans(spans: Column) -> Column:
    """Spans as text: kind, start and end joined by colons, spans by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
