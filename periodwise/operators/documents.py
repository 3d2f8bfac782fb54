"""Statement documents: validity, the period axis, long-form cells and wide tables.

A document is ``{"company": {...}, "financials": {"annuals": F, "quarterly": F}}``
where each block ``F`` holds a ``"Fiscal Year"`` label array, a ``"Preliminary"``
flag array and six section objects mapping metric names to value arrays that
are aligned by position with the labels.

Row semantics of every statement table:

* one row per position ``i`` below the shorter of the label and flag arrays,
  none when either is missing or not an array;
* a metric array that is shorter, missing, or not an array gives NULL and never
  adds or removes rows; extra elements are ignored.

Joining one exploded relation per metric on (ticker, index) would cost a
join per column.  Here each document is parsed once into a variant, the label axis is exploded
once, and every metric is a positional lookup in the same row -- one
``Generate``, no join and no shuffle per table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodwise.functions.json_values import FRACTIONS, object_parses_ignoring_repeats, parse_object, variant_int, variant_text
from periodwise.functions.names import is_document_key, ticker_from_key
from periodwise.functions.periods import year_month_to_date
from periodwise.sources.tables import spread

# The two frequency blocks and six sections of a document; each pair is one statement table.
FREQUENCIES = ("annuals", "quarterly")
SECTIONS = (
    "balance_sheet",
    "cashflow_statement",
    "income_statement",
    "per_share_data_array",
    "valuation_and_quality",
    "valuation_ratios",
)
# Fixed leading columns of every statement table.
FIXED_COLUMNS = ("ticker", "Fiscal Year", "Preliminary")
# Declared text bounds of the statement tables: period label and metric value.
LABEL_MAX_LEN = 10
VALUE_MAX_LEN = 20


def table_name(frequency: str, section: str) -> str:
    return f"{frequency}_{section}"


STATEMENT_TABLES = tuple(table_name(f, s) for f in FREQUENCIES for s in SECTIONS)


# --------------------------------------------------------------------------- scan and parse


def document_scan(doc_store: DataFrame) -> DataFrame:
    """Documents with a well-shaped key: ticker from the key, validity and quarterly presence checked.

    Columns: object_key, ticker, body, modified_at, valid, has_quarterly, doc (variant or NULL).
    """
    scanned = spread(doc_store.where(is_document_key(F.col("object_key")))).select(
        "object_key",
        ticker_from_key(F.col("object_key")).alias("ticker"),
        "body",
        "modified_at",
        parse_object(F.col("body")).alias("doc"),
    )
    quarterly = F.try_variant_get(F.col("doc"), "$.financials.quarterly", "variant")
    return scanned.select(
        "object_key",
        "ticker",
        "body",
        "modified_at",
        F.col("doc").isNotNull().alias("valid"),
        F.coalesce(F.schema_of_variant(quarterly).startswith("OBJECT"), F.lit(False)).alias("has_quarterly"),
        "doc",
    )


def only_valid(scanned: DataFrame, *cols: str) -> DataFrame:
    """Valid documents of a scan, keeping ``cols`` and ``doc``.

    The rows are emitted by a generator over a zero-or-one-element array
    rather than by a filter: a filter on the parsed column would be pushed
    below the projection and parse every body a second time.
    """
    return scanned.select(*cols, F.explode(F.array_compact(F.array("doc"))).alias("doc"))


def parse_documents(doc_store: DataFrame) -> DataFrame:
    """Valid documents only: ticker, object_key, doc (variant)."""
    return only_valid(document_scan(doc_store), "ticker", "object_key")


def _path(frequency: str, *keys: str) -> str:
    parts = "".join(f'["{k}"]' for k in keys)
    return f'$.financials.{frequency}{parts}'


def _block(doc: Column, frequency: str, maps: str | None = "values", sections: Sequence[str] = SECTIONS) -> Column:
    """Everything one frequency contributes: labels, flags, n and (optionally) section maps.

    ``maps`` chooses how each section object is read: ``"values"`` as
    ``map<string, variant>`` (every key, whatever its value), ``"arrays"`` as
    ``map<string, array<variant>>`` (non-arrays become NULL), ``"texts"`` as the
    same with each value as text, or ``None`` to skip sections when only the
    period axis is needed.
    """
    labels = F.try_variant_get(doc, _path(frequency, "Fiscal Year"), "array<variant>")
    flags = F.try_variant_get(doc, _path(frequency, "Preliminary"), "array<variant>")
    n = F.when(labels.isNotNull() & flags.isNotNull(), F.least(F.array_size(labels), F.array_size(flags)))
    fields = [F.lit(frequency).alias("frequency"), labels.alias("labels"), flags.alias("flags"), n.alias("n")]
    if maps is not None:

        def read(section: str) -> Column:
            if maps == "texts":
                return _section_texts(doc, _path(frequency, section))
            return F.try_variant_get(doc, _path(frequency, section), "map<string,variant>" if maps == "values" else "map<string,array<variant>>")

        fields.append(F.array(*[F.struct(F.lit(s).alias("section"), read(s).alias(maps)) for s in sections]).alias("sections"))
    return F.struct(*fields)


def _section_texts(doc: Column, path: str) -> Column:
    """A section's metrics with their values as ``variant_text`` prints them.

    Only fractions are printed otherwise than by a plain cast, so a section without any is cast as a whole.
    """
    fractions = F.schema_of_variant(F.try_variant_get(doc, path, "variant")).rlike(FRACTIONS)
    one_by_one = F.transform_values(
        F.try_variant_get(doc, path, "map<string,array<variant>>"), lambda _, values: F.transform(values, variant_text)
    )
    return F.when(fractions, one_by_one).otherwise(F.try_variant_get(doc, path, "map<string,array<string>>"))


def frequency_blocks(
    parsed: DataFrame, frequencies: Sequence[str] = FREQUENCIES, maps: str | None = "values"
) -> DataFrame:
    """One row per (valid document, frequency); the variant is dropped after extraction."""
    blocks = F.array(*[_block(F.col("doc"), f, maps) for f in frequencies])
    return parsed.select("ticker", F.explode(blocks).alias("b")).select("ticker", "b.*")


def _positions(blocks: DataFrame, *keep: str) -> DataFrame:
    """Explode the period axis of each block: ticker, frequency, position, fiscal_year, preliminary, ..."""
    exploded = blocks.select(
        "ticker",
        "frequency",
        "flags",
        *keep,
        F.posexplode(F.slice("labels", 1, F.col("n"))).alias("position", "label"),
    )
    return exploded.select(
        "ticker",
        "frequency",
        F.col("position").cast("int").alias("position"),
        variant_text(F.col("label")).alias("fiscal_year"),
        variant_int(F.get(F.col("flags"), F.col("position"))).alias("preliminary"),
        *keep,
    )


def explode_periods(parsed: DataFrame) -> DataFrame:
    """The period axis: one row per ticker, frequency and statement-table position."""
    rows = _positions(frequency_blocks(parsed, maps=None))
    return rows.select(
        "ticker",
        "frequency",
        "position",
        "fiscal_year",
        "preliminary",
        year_month_to_date("fiscal_year").alias("period_month"),
    )


def statement_cells(parsed: DataFrame) -> DataFrame:
    """Long form of all twelve tables: one row per ticker, frequency, section, position and present metric."""
    blocks = frequency_blocks(parsed)
    per_section = blocks.select(
        "ticker", "frequency", "labels", "flags", "n", F.explode("sections").alias("s")
    ).select("ticker", "frequency", "labels", "flags", "n", F.col("s.section").alias("section"), F.col("s.values").alias("values"))
    per_metric = per_section.select(
        "ticker", "frequency", "labels", "flags", "n", "section", F.explode("values").alias("metric", "mv")
    ).select(
        "ticker",
        "frequency",
        "labels",
        "flags",
        "n",
        "section",
        "metric",
        F.try_variant_get(F.col("mv"), "$", "array<variant>").alias("arr"),
    )
    cells = _positions(per_metric, "section", "metric", "arr")
    return cells.select(
        "ticker",
        "frequency",
        "section",
        "position",
        "fiscal_year",
        "preliminary",
        "metric",
        variant_text(F.get(F.col("arr"), F.col("position"))).alias("value"),
    )


# --------------------------------------------------------------------------- key discovery


def section_keys_all(parsed: DataFrame) -> DataFrame:
    """Every (frequency, section, metric) name in any valid document, with how many documents hold it."""
    blocks = frequency_blocks(parsed)
    keys = blocks.select("frequency", F.explode("sections").alias("s")).select(
        "frequency", F.col("s.section").alias("section"), F.explode(F.map_keys("s.values")).alias("metric")
    )
    return keys.groupBy("frequency", "section", "metric").agg(F.count(F.lit(1)).alias("documents"))


def first_document(parsed: DataFrame) -> DataFrame:
    """The valid document with the smallest ticker (binary order), as a one-row frame."""
    return parsed.orderBy("ticker").limit(1)


def section_keys_first(parsed: DataFrame) -> DataFrame:
    """Metric names of the single valid document with the smallest ticker."""
    blocks = frequency_blocks(first_document(parsed))
    return blocks.select("frequency", F.explode("sections").alias("s")).select(
        "frequency", F.col("s.section").alias("section"), F.explode(F.map_keys("s.values")).alias("metric")
    )


def discover_keys(parsed: DataFrame, frequency: str, section: str, discover: str = "all") -> list[str]:
    """Column names for one table, sorted in binary order.  Only names reach the driver."""
    if discover == "all":
        source = section_keys_all(parsed)
    elif discover == "first":
        source = section_keys_first(parsed)
    else:
        raise ValueError(f"discover must be 'all' or 'first', not {discover!r}")
    rows = (
        source.where((F.col("frequency") == frequency) & (F.col("section") == section))
        .select("metric")
        .distinct()
        .collect()
    )
    return sorted(r.metric for r in rows)


def name_collisions(names: Iterable[str]) -> list[tuple[str, str]]:
    """Pairs of names that would clash as columns: equal ignoring case, or equal to a fixed column."""
    names = sorted(set(names))
    out: list[tuple[str, str]] = []
    by_lower: dict[str, list[str]] = {}
    for n in names:
        by_lower.setdefault(n.lower(), []).append(n)
    for group in by_lower.values():
        for i, a in enumerate(group):
            for b in group[i + 1 :]:
                out.append((a, b))
    fixed = {c.lower(): c for c in FIXED_COLUMNS}
    for n in names:
        if n.lower() in fixed:
            out.append((n, fixed[n.lower()]))
    return out


def metric_name_collisions(parsed: DataFrame) -> DataFrame:
    """Names that would clash in one statement table, computed from the discovered names.

    Pairs come from a self-join on the lower-cased name within (frequency,
    section) -- the groups are spellings of one name, so this never pairs
    unrelated names -- plus matches against the three fixed columns.
    """
    keys = section_keys_all(parsed).select("frequency", "section", "metric").withColumn("lower", F.lower("metric"))
    a = keys.alias("a")
    b = keys.alias("b")
    pairs = a.join(
        b,
        (F.col("a.frequency") == F.col("b.frequency"))
        & (F.col("a.section") == F.col("b.section"))
        & (F.col("a.lower") == F.col("b.lower"))
        & (F.col("a.metric") < F.col("b.metric")),
    ).select("a.frequency", "a.section", F.col("a.metric").alias("name_a"), F.col("b.metric").alias("name_b"))
    fixed = F.create_map(*[x for c in FIXED_COLUMNS for x in (F.lit(c.lower()), F.lit(c))])
    with_fixed = keys.select(
        "frequency", "section", F.col("metric").alias("name_a"), F.try_element_at(fixed, F.col("lower")).alias("name_b")
    ).where(F.col("name_b").isNotNull())
    return pairs.unionByName(with_fixed)


# --------------------------------------------------------------------------- wide tables


class ColumnCollisionError(ValueError):
    """Two metric names would become the same column."""


def flatten_section(
    parsed: DataFrame,
    frequency: str,
    section: str,
    keys: Sequence[str] | None = None,
    discover: str = "all",
) -> DataFrame:
    """One wide statement table: ticker, ``Fiscal Year``, ``Preliminary`` and one text column per metric.

    ``keys`` skips discovery; otherwise names are discovered (``all``: union over
    valid documents; ``first``: the document with the smallest ticker).  Names are
    used verbatim, only as map keys and aliases.
    """
    if keys is None:
        keys = discover_keys(parsed, frequency, section, discover)
    keys = sorted(set(keys))
    clashes = name_collisions(keys)
    if clashes:
        raise ColumnCollisionError(f"{table_name(frequency, section)}: column names collide: {clashes[:10]}")
    blocks = parsed.select("ticker", _block(F.col("doc"), frequency, "arrays", (section,)).alias("b")).select(
        "ticker", "b.frequency", "b.labels", "b.flags", "b.n", F.col("b.sections")[0]["arrays"].alias("arrays")
    )
    rows = _positions(blocks, "arrays")
    metric_cols = [
        variant_text(F.get(F.try_element_at(F.col("arrays"), F.lit(k)), F.col("position"))).alias(k) for k in keys
    ]
    return rows.select(
        "ticker",
        F.col("fiscal_year").alias("Fiscal Year"),
        F.col("preliminary").alias("Preliminary"),
        *metric_cols,
    )


def _violations(cells: DataFrame, periods: DataFrame, *keep: str) -> DataFrame:
    """Labels over 10 and values over 20 code points, which the tables' declared bounds forbid."""
    values = cells.where(F.length("value") > VALUE_MAX_LEN).select(
        *keep,
        F.lit("value").alias("kind"),
        "ticker",
        "frequency",
        "section",
        "position",
        "metric",
        F.col("value").alias("text"),
        F.length("value").alias("length"),
    )
    labels = periods.where(F.length("fiscal_year") > LABEL_MAX_LEN).select(
        *keep,
        F.lit("label").alias("kind"),
        "ticker",
        "frequency",
        F.lit(None).cast("string").alias("section"),
        "position",
        F.lit(None).cast("string").alias("metric"),
        F.col("fiscal_year").alias("text"),
        F.length("fiscal_year").alias("length"),
    )
    return values.unionByName(labels)


def bounded_text_violations(parsed: DataFrame) -> DataFrame:
    return _violations(statement_cells(parsed), explode_periods(parsed))


# --------------------------------------------------------------------------- per-document reports


def latest_loaded_period(parsed: DataFrame) -> DataFrame:
    """Newest parsable quarterly label per ticker with at least one quarterly row.

    Tickers are unique per document, so the maximum is taken inside each row
    with array functions: no explode and no shuffle.
    """
    blocks = frequency_blocks(parsed, ("quarterly",), maps=None).where(F.col("n") > 0)
    dates = F.transform(F.slice("labels", 1, F.col("n")), lambda e: year_month_to_date(variant_text(e)))
    return blocks.select("ticker", F.array_max(dates).alias("latest"))


def document_profile(doc_store: DataFrame) -> DataFrame:
    """Size and shape of every valid document, computed per row without a shuffle."""
    scanned = only_valid(document_scan(doc_store), "ticker", "body")
    blocks = F.array(*[_block(F.col("doc"), f, "values") for f in FREQUENCIES])
    with_blocks = scanned.select("ticker", "body", blocks.alias("blocks"))

    def n_of(i: int) -> Column:
        return F.coalesce(F.col("blocks")[i]["n"], F.lit(0)).cast("int")

    metrics = F.aggregate(
        F.transform(
            "blocks",
            lambda b: F.aggregate(
                F.transform(b["sections"], lambda s: F.coalesce(F.size(s["values"]), F.lit(0))), F.lit(0), lambda acc, x: acc + x
            ),
        ),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    ragged = F.exists(
        "blocks",
        lambda b: F.exists(
            b["sections"],
            lambda s: F.exists(
                F.map_values(s["values"]),
                lambda mv: F.coalesce(
                    F.try_variant_get(mv, "$", "array<variant>").isNull()
                    | (F.array_size(F.try_variant_get(mv, "$", "array<variant>")) != F.array_size(b["labels"])),
                    F.lit(False),
                ),
            ),
        ),
    )
    idx = {f: i for i, f in enumerate(FREQUENCIES)}
    return with_blocks.select(
        "ticker",
        F.octet_length("body").cast("bigint").alias("bytes"),
        n_of(idx["annuals"]).alias("annual_periods"),
        n_of(idx["quarterly"]).alias("quarterly_periods"),
        metrics.cast("int").alias("metrics"),
        F.coalesce(ragged, F.lit(False)).alias("ragged"),
    )


def _reject_reason(doc: Column) -> Column:
    """Why the document of columns ``object_key`` and ``body`` gives no statement row; NULL if it gives some."""
    blocks = F.array(*[_block(doc, f, maps=None) for f in FREQUENCIES])
    gives_rows = F.coalesce(F.exists(blocks, lambda b: b["n"] > 0), F.lit(False))
    # a key holding JSON null is still present: the lookup then gives a variant null, not SQL NULL
    has_error = F.try_variant_get(doc, "$.error", "variant").isNotNull()
    has_financials = F.try_variant_get(doc, "$.financials", "variant").isNotNull()
    key_ok = is_document_key(F.col("object_key"))
    blank = ~F.col("body").rlike(r"(?U)\S")
    return (
        F.when(~key_ok, "bad_key")
        .when(F.col("body").isNull() | blank, "empty")
        .when(doc.isNull() & ~object_parses_ignoring_repeats(F.col("body")), "unparsable")
        .when(doc.isNull(), "repeated_key")
        .when(gives_rows, None)
        .when(has_error & ~has_financials, "error_document")
        .otherwise("no_periods")
    )


def document_rejects(doc_store: DataFrame) -> DataFrame:
    """Documents that give no statement row, each with the first reason that applies."""
    parsed = spread(doc_store).select("object_key", "body", parse_object(F.col("body")).alias("doc"))
    reason = _reject_reason(F.col("doc"))
    # zero or one output row per document, emitted by a generator so the parse is not repeated in a filter
    return parsed.select("object_key", F.explode(F.array_compact(F.array(reason))).alias("reason"))


# --------------------------------------------------------------------------- documents as stored blocks


def document_blocks(doc_store: DataFrame, *keep: str) -> DataFrame:
    """Everything the statement tables need of each document, from one parse: two rows a document, one a frequency.

    Columns: ``keep``, object_key, ticker, reason (why the document gives no rows, else NULL), frequency, the period axis as
    ``fiscal_year`` and ``preliminary`` arrays of equal length, and for each section a map from metric name to its values
    as text (NULL for a metric that is no array).  Rejected documents keep their rows, so that nothing is parsed again to
    list them; bad keys and invalid bodies have empty arrays and NULL maps.
    """
    parsed = spread(doc_store).select(*keep, "object_key", "body", parse_object(F.col("body")).alias("doc"))
    doc = F.when(is_document_key(F.col("object_key")), F.col("doc"))
    blocks = F.explode(F.array(*[_block(doc, f, "texts") for f in FREQUENCIES]))
    rows = parsed.select(*keep, "object_key", _reject_reason(F.col("doc")).alias("reason"), blocks.alias("b"))
    return rows.select(
        *keep, "object_key", ticker_from_key(F.col("object_key")).alias("ticker"), "reason", "b.frequency", *_block_texts(F.col("b"))
    )


def _block_texts(block: Column) -> list[Column]:
    """The period axis and the sections of a block read with ``"texts"``, as texts and flags of the block's ``n`` periods."""
    n = F.coalesce(block["n"], F.lit(0))

    def axis(values: Column, convert: Callable[[Column], Column]) -> Column:
        return F.transform(F.slice(F.coalesce(values, F.array().cast("array<variant>")), 1, n), convert)

    return [
        axis(block["labels"], variant_text).alias("fiscal_year"),
        axis(block["flags"], variant_int).alias("preliminary"),
        *[
            F.transform_values(block["sections"][i]["texts"], lambda _, values: F.slice(values, 1, n)).alias(section)
            for i, section in enumerate(SECTIONS)
        ],
    ]


def replaced_blocks(pairs: DataFrame) -> DataFrame:
    """Old and new version of each replaced document side by side: one row per document and frequency.

    ``pairs`` holds object_key, old_body and new_body.  Each body is parsed once; documents of which either version is
    invalid give no row.  Columns: ticker, frequency, and the structs ``old`` and ``new`` with the period axis and sections.
    """
    parsed = pairs.where(is_document_key(F.col("object_key"))).select(
        ticker_from_key(F.col("object_key")).alias("ticker"),
        parse_object(F.col("old_body")).alias("old"),
        parse_object(F.col("new_body")).alias("new"),
    )
    sides = [F.struct(*[_block(F.col(v), f, "texts").alias(v) for v in ("old", "new")]) for f in FREQUENCIES]
    # a generator instead of a filter, which would be pushed down and parse again
    both_valid = F.when(F.col("old").isNotNull() & F.col("new").isNotNull(), F.array(*sides))
    blocks = parsed.select("ticker", F.explode(both_valid).alias("b"))
    return blocks.select("ticker", "b.old.frequency", *[F.struct(*_block_texts(F.col("b")[v])).alias(v) for v in ("old", "new")])


def block_metrics(blocks: DataFrame, *keep: str) -> DataFrame:
    """frequency, section, metric and ``keep`` for every metric that a document holds."""
    names = F.array(*[F.struct(F.lit(s).alias("section"), F.map_keys(s).alias("metrics")) for s in SECTIONS])
    per_section = blocks.select(*keep, "frequency", F.explode(names).alias("s"))
    return per_section.select(*keep, "frequency", "s.section", F.explode("s.metrics").alias("metric"))


def section_table(blocks: DataFrame, frequency: str, section: str, metrics: Sequence[str], *keep: str) -> DataFrame:
    """One wide statement table from stored blocks; only that section's column is read."""
    # each metric is looked up once for a document, not again for each of its periods
    values = F.struct(*[F.try_element_at(section, F.lit(metric)).alias(f"m{i}") for i, metric in enumerate(metrics)])
    documents = blocks.where(F.col("frequency") == frequency).select(*keep, "ticker", "preliminary", "fiscal_year", values.alias("values"))
    periods = documents.select(*keep, "ticker", "preliminary", "values", F.posexplode("fiscal_year").alias("position", "label"))
    return periods.select(
        *keep,
        "ticker",
        F.col("label").alias("Fiscal Year"),
        F.get("preliminary", F.col("position")).alias("Preliminary"),
        *[F.get(f"values.m{i}", F.col("position")).alias(metric) for i, metric in enumerate(metrics)],
    )


def block_cells(blocks: DataFrame, *keep: str) -> DataFrame:
    """Long form of the statement tables from stored blocks, as ``statement_cells`` gives it, with ``keep`` in front."""
    sections = F.array(*[F.struct(F.lit(s).alias("section"), F.col(s).alias("metrics")) for s in SECTIONS])
    per_metric = (
        blocks.where(F.size("fiscal_year") > 0)
        .select(*keep, "ticker", "frequency", "fiscal_year", "preliminary", F.explode(sections).alias("s"))
        .select(*keep, "ticker", "frequency", "fiscal_year", "preliminary", "s.section", F.explode("s.metrics").alias("metric", "values"))
    )
    cells = per_metric.select("*", F.posexplode("fiscal_year").alias("position", "label"))
    return cells.select(
        *keep,
        "ticker",
        "frequency",
        "section",
        "position",
        F.col("label").alias("fiscal_year"),
        F.get("preliminary", F.col("position")).alias("preliminary"),
        "metric",
        F.get("values", F.col("position")).alias("value"),
    )


def block_violations(blocks: DataFrame, *keep: str) -> DataFrame:
    """``bounded_text_violations`` from stored blocks, with ``keep`` in front."""
    periods = blocks.select(*keep, "ticker", "frequency", F.posexplode("fiscal_year").alias("position", "fiscal_year"))
    return _violations(block_cells(blocks, *keep), periods, *keep)
