"""Personal data in texts: plain patterns, and boosted trees over wider candidates.

Patterns find e-mail addresses, IP addresses, payment cards and phone
numbers; these findings always stay.  Two wider generators propose number
groups and address-like text.  Boosted trees judge each proposal by its
format and the words before it.  They learn from proposals that coincide with
a plain finding and from those that are provably something else, such as dates,
versions and prices.  All others are unlabelled: they may be what the patterns
miss.  A threshold set on held-out proposals selects the ones to add.

Searching, judging and redacting are expressions on the text column: the
trees become conditional expressions, so no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.array_blocks import in_blocks, once
from eventide.llm.storage import free_name

#: Kinds of findings, in the order in which those with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "address", "number")

# A run of characters is searched from its start only, or from where the last finding ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: The wider generators: text around an at sign in any notation, and long groups of digits.
ADDRESS = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]++(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]++)*+"
NUMBER = r"[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,}+"

#: Quick tests that every text with a match of a pattern passes.
HINTS = {EMAIL: "@", IP: r"[0-9]\.[0-9]", ADDRESS: r"@|[(\[]at[)\]]"}

#: Words that often stand before personal data.
CONTEXT = r"(?i)(phone|tel|call|fax|mobile|mail|contact|card|account|address|ssn|passport)\W*$"
CONTEXT_CHARACTERS = 24

#: Number groups that are dates, with or without an hour.
DATE = (r"^(?:(?:19|20)[0-9]{2}([.-])(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12][0-9]|3[01])"
        r"|(?:0?[1-9]|[12][0-9]|3[01])([.-])(?:0?[1-9]|[12][0-9]|3[01])\2(?:19|20)[0-9]{2})(?: [0-9]{1,2})?$")
#: What stands before a version, an amount of money, and the digits at the end of a longer hexadecimal string.
BEFORE_VERSION = r"(?i)(?:^|[^\p{L}])(?:v|version|release|build)[ .:]{0,2}$"
BEFORE_PRICE = r"(?:\p{Sc}|(?:^|[^\p{L}])(?:USD|EUR|GBP|CHF|JPY)) ?$"
BEFORE_HEX_END = r"[0-9][0-9a-f]*[a-f]$"
#: An amount with thousands and cents, and a quantity at a price.
AMOUNT = r"^[0-9]{1,3}(?: [0-9]{3})+\.[0-9]{2}$|^[0-9.]+ @ ?[0-9.]+$"
#: A number with spaces between its thousands, and sizes in a row.  A phone number can look alike, but is named as such.
COUNT = r"^[1-9][0-9]{0,2}(?: [0-9]{3})+$|^[1-9][0-9]{2,3}(?: [1-9][0-9]{2,3}){2,}$"
#: An at sign apart from its words, with no dot in what follows.
AT_PLACE = r"(?: @ ?|@ |[(\[]at[)\]] ?)[A-Za-z0-9-]+$"
BEFORE_DOI_END = r"(?i)(?:10\.[0-9]{4,9}/|doi[:./ ])[^\s]*$"

#: Documents that the trees are fitted on, at most.
SAMPLE_DOCUMENTS = 20_000
ROUNDS = 20
DEPTH = 3
#: Share of held-out proposals above the threshold that must be right.
MIN_PRECISION = 0.98

#: A tree node: feature, bound, and the nodes for values up to the bound and above it; or a leaf's value.
Node = tuple[str, float, "Node", "Node"] | float


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The numbers (0 or more) of an array combined up to each item, by addition or maximum."""
    none = F.array().cast("array<int>")

    def add(seen: Column, number: Column) -> Column:
        now = combine(seen.now, number)
        return F.struct(now.alias("now"), F.concat(seen.all, F.array(now)).alias("all"))

    def append(seen: Column, block: Column) -> Column:
        moved = F.transform(block.all, lambda number: combine(number, seen.now))
        return F.struct(combine(seen.now, block.now).alias("now"), F.concat(seen.all, F.array(moved)).alias("all"))

    blocks = F.transform(in_blocks(numbers), lambda block: F.aggregate(block, F.struct(F.lit(0).alias("now"), none.alias("all")), add))
    start = F.struct(F.lit(0).alias("now"), F.array().cast("array<array<int>>").alias("all"))
    return F.aggregate(blocks, start, append, lambda seen: F.flatten(seen.all))


def located(text: Column, pattern: str, kind: str) -> Column:
    """All matches of a pattern as structs of start and end in code points, kind, value and the text before."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    empty = F.array().cast("array<struct<start: int, order: int, end: int, value: string, before: string>>")
    pairs = F.filter(F.arrays_zip(values.alias("value"), gaps.alias("gap")), lambda pair: pair.value.isNotNull())

    def placed(found: Column) -> Column:
        ends = running(F.transform(found, lambda pair: F.length(pair.gap) + F.length(pair.value)), Column.__add__)
        return F.zip_with(found, ends, lambda pair, end: F.struct(
            (end - F.length(pair.value)).alias("start"), F.lit(KINDS.index(kind)).alias("order"), end.alias("end"), pair.value.alias("value"),
            F.right(pair.gap, F.lit(CONTEXT_CHARACTERS)).alias("before")))

    likely = text.rlike(HINTS.get(pattern, pattern)) & text.rlike(pattern)
    return F.when(likely, once(pairs, placed)).otherwise(empty)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_valid(found: Column) -> Column:
    """Whether a plain finding passes its kind's check."""
    n_digits = F.length(digits(found.value))
    parts = F.split(found.value, r"\.")
    small = F.forall(parts, lambda part: part.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})$"))
    card = n_digits.between(14, 19) & F.call_function("luhn_check", digits(found.value))
    return (F.when(found.order == KINDS.index("ip"), small).when(found.order == KINDS.index("card"), card)
            .when(found.order == KINDS.index("phone"), n_digits.between(10, 15)).otherwise(F.lit(True)))


def format_features(found: Column) -> dict[str, Column]:
    """What the trees see of a proposal: its format and what stands before it."""
    value = found.value
    plain = digits(value)
    return {
        "is_address": (found.order == KINDS.index("address")).cast("double"),
        # Without the plus sign, which the phone pattern needs and other notations lack.
        "length": F.length(F.regexp_replace(value, r"^\+", "")).cast("double"),
        "n_digits": F.length(plain).cast("double"),
        "n_separators": F.length(F.regexp_replace(value, r"[^ ().-]", "")).cast("double"),
        "n_dots": F.length(F.regexp_replace(value, r"[^.]", "")).cast("double"),
        "longest_group": F.array_max(F.transform(F.split(value, "[^0-9]+"), F.length)).cast("double"),
        "has_bracket": value.contains("(").cast("double"),
        "checksum": F.coalesce((F.length(plain) >= 14) & F.call_function("luhn_check", plain), F.lit(False)).cast("double"),
        "named_before": found.before.rlike(CONTEXT).cast("double"),
    }


def is_something_else(found: Column) -> Column:
    """Whether a proposal is provably no personal data.

    That is a date, a version, a price, a count, a size, the end of a hexadecimal string or of a
    DOI, a word after an at sign that stands apart, or a number that is too long for a phone and is no card.
    """
    value, before = found.value, found.before
    no_card = value.rlike("^[0-9]{16,}$") & ~((F.length(value) <= 19) & F.call_function("luhn_check", digits(value)))
    return (value.rlike(DATE) | value.rlike(AMOUNT) | (value.rlike(r"^[0-9]+(\.[0-9]+)+$") & before.rlike(BEFORE_VERSION))
            | (value.rlike("^[0-9]") & (before.rlike(BEFORE_PRICE) | before.rlike(BEFORE_HEX_END))) | no_card
            | (value.rlike(COUNT) & ~before.rlike(CONTEXT)) | value.rlike(AT_PLACE) | before.rlike(BEFORE_DOI_END))


def overlaps(found: Column, blocks: Column) -> Column:
    """Whether a finding overlaps one of those in ``blocks`` (see ``blocks_of``)."""

    def meet(one: Column, other: Column) -> Column:
        return (other.start < one.end) & (one.start < other.end)

    return F.exists(blocks, lambda block: meet(found, block) & F.exists(block["items"], lambda other: meet(found, other)))


def blocks_of(findings: Column) -> Column:
    """Findings in order, in blocks with the range that each takes up."""
    return F.transform(in_blocks(F.array_sort(findings)), lambda items: F.struct(
        F.array_min(items["start"]).alias("start"), F.array_max(items["end"]).alias("end"), items.alias("items")))


def with_candidates(docs: DataFrame, plain: str, wide: str) -> DataFrame:
    """Add the valid plain findings and the wider proposals of ``text`` as two array columns."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = F.concat(*[located(text, pattern, kind) for pattern, kind in ((EMAIL, "email"), (IP, "ip"), (CARD, "card"), (PHONE, "phone"))])
    proposed = F.concat(located(text, ADDRESS, "address"), located(text, NUMBER, "number"))
    return docs.withColumns({plain: F.filter(found, is_valid), wide: proposed})


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees over proposals; those with a total above the threshold are personal data."""

    trees: tuple[Node, ...]
    threshold: float

    def accepts(self, found: Column) -> Column:
        if not self.trees:
            return F.lit(False)
        features = format_features(found)

        def value(node: Node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, bound, low, high = node
            return F.when(features[feature] <= bound, value(low)).otherwise(value(high))

        return sum((value(tree) for tree in self.trees[1:]), value(self.trees[0])) >= self.threshold


def grow_tree(features: dict[str, np.ndarray], slope: np.ndarray, curve: np.ndarray, depth: int, rate: float = 0.3) -> Node:
    """A regression tree by Newton gains on the loss's slope and curvature."""

    def gain(slopes: np.ndarray, curves: np.ndarray) -> np.ndarray:
        return slopes ** 2 / (curves + 1.0)

    best = (1e-6, "", 0.0)
    if depth:
        for name, values in features.items():
            order = np.argsort(values, kind="stable")
            ordered = values[order]
            cuts = np.flatnonzero(ordered[1:] > ordered[:-1])
            if not len(cuts):
                continue
            slopes, curves = np.cumsum(slope[order]), np.cumsum(curve[order])
            gains = (gain(slopes[cuts], curves[cuts]) + gain(slopes[-1] - slopes[cuts], curves[-1] - curves[cuts])
                     - gain(slopes[-1], curves[-1]))
            at = int(gains.argmax())
            if gains[at] > best[0]:
                best = (float(gains[at]), name, float(ordered[cuts[at]] + ordered[cuts[at] + 1]) / 2)
    if not best[1]:
        return float(-rate * slope.sum() / (curve.sum() + 1.0))
    low = features[best[1]] <= best[2]
    sides = [grow_tree({name: values[side] for name, values in features.items()}, slope[side], curve[side], depth - 1, rate)
             for side in (low, ~low)]
    return best[1], best[2], sides[0], sides[1]


def tree_values(node: Node, features: dict[str, np.ndarray], n: int) -> np.ndarray:
    if isinstance(node, float):
        return np.full(n, node)
    name, bound, low, high = node
    return np.where(features[name] <= bound, tree_values(low, features, n), tree_values(high, features, n))


def train_spans(docs: DataFrame, *, sample_documents: int = SAMPLE_DOCUMENTS) -> SpanModel:
    """Fit trees to the proposals of at most ``sample_documents`` documents, chosen by a hash of their ids.

    A proposal is right if it overlaps a valid plain finding, and wrong if it
    is provably something else.  Others are left out.  Every fourth is held
    out to set the threshold.  When no threshold is precise enough, or all
    labels are alike, nothing is added to the plain findings.
    """
    usable = docs.select("doc_id", "text").dropna()
    chosen = usable.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents)
    sampled = usable.join(F.broadcast(chosen.distinct()), "doc_id")
    found = with_candidates(sampled, "plain", "wide").withColumn("plain", blocks_of(F.col("plain"))).select(
        "doc_id", "plain", F.explode_outer("wide").alias("found"))
    columns = format_features(F.col("found"))
    label = F.when(overlaps(F.col("found"), F.col("plain")), True).when(is_something_else(F.col("found")), False)
    rows = found.select("doc_id", "found.start", label.alias("right"),
                        *[column.alias(name) for name, column in columns.items()]).collect()
    rows = sorted((row for row in rows if row.right is not None), key=lambda row: (row.doc_id, row.start, row.length))
    right = np.array([row.right for row in rows], bool)
    features = {name: np.array([row[name] for row in rows], float) for name in columns}
    held = np.arange(len(rows)) % 4 == 3
    if len(set(right[held])) < 2 or len(set(right[~held])) < 2:
        return SpanModel((), 0.0)
    total = np.zeros(len(rows))
    trees = []
    fitted = {name: values[~held] for name, values in features.items()}
    for _ in range(ROUNDS):
        chance = 1 / (1 + np.exp(-total[~held]))
        trees.append(grow_tree(fitted, chance - right[~held], chance * (1 - chance), DEPTH))
        total += tree_values(trees[-1], features, len(rows))
    order = np.argsort(-total[held], kind="stable")
    scores = total[held][order]
    precision = np.cumsum(right[held][order]) / np.arange(1, len(order) + 1)
    last_of_score = np.append(scores[1:] < scores[:-1], True)
    good = np.flatnonzero((precision >= MIN_PRECISION) & last_of_score)
    return SpanModel(tuple(trees), float(scores[good[-1]]) - 1e-9) if len(good) else SpanModel((), 0.0)


def with_findings(docs: DataFrame, model: SpanModel, plain: str, added: str) -> DataFrame:
    """Add two arrays of findings (start, order, end, value, before), each sorted by start and kind.

    ``plain`` holds the valid pattern findings and ``added`` the accepted
    proposals that overlap none of them and may be personal data.  ``order`` is the place of the kind
    in ``KINDS``.  NULL texts have no findings.
    """
    found = with_candidates(docs, plain, added)
    new = once(F.struct(blocks_of(F.col(plain)).alias("plain"), F.col(added).alias("wide")), lambda both: F.filter(
        both.wide, lambda item: ~overlaps(item, both.plain) & ~is_something_else(item) & model.accepts(item)))
    return found.withColumns({plain: F.array_sort(plain), added: F.array_sort(new)})


def redacted(text: Column, findings: Column) -> Column:
    """The text with each finding replaced by its kind in brackets; overlapping findings are cut together.

    ``findings`` are sorted by start.
    """
    names = F.array(*[F.lit(f"[{kind}]") for kind in KINDS])

    def cut(found: Column) -> Column:
        # ``at`` is where the text before a finding begins, and ``done`` where the findings so far end.
        done = running(found["end"], F.greatest)
        spans = F.zip_with(found, F.arrays_zip(F.concat(F.array(F.lit(0)), done).alias("at"), done.alias("done")), lambda item, reached: F.struct(
            item.start.alias("start"), item.order.alias("order"), reached.at.alias("at"), reached.done.alias("done")))
        spans = F.filter(spans, lambda span: span.start.isNotNull())

        def pieces(block: Column) -> Column:
            first = block[0].at
            part = F.substring(text, first + 1, F.element_at(block, -1).done - first)
            return once(part, lambda passage: F.array_join(F.transform(block, lambda span: F.when(span.start >= span.at, F.concat(
                F.substring(passage, span.at - first + 1, span.start - span.at), F.element_at(names, span.order + 1))).otherwise("")), ""))

        rest = F.substring(text, F.array_max(found["end"]) + 1, F.length(text))
        return F.concat(F.array_join(F.transform(in_blocks(spans), pieces), ""), rest)

    return F.when(F.size(findings) > 0, once(findings, cut)).otherwise(text)


def without_personal_data(docs: DataFrame) -> DataFrame:
    """Replace all personal data in ``text`` by the name of its kind, with the columns as before."""
    plain, added = free_name(docs, "plain_findings"), free_name(docs, "added_findings")
    found = with_findings(docs, train_spans(docs), plain, added)
    text = redacted(F.col("text"), F.array_sort(F.concat(plain, added)))
    return found.withColumn("text", text).select(*docs.columns)
