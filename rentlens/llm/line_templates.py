"""Remove boilerplate lines by log template mining, using only DataFrame operations.

The parse tree has a fixed depth, as in the Drain log parser (He et al., 2017): a line's token count and leading tokens
determine its leaf. Within a leaf, tokens that many lines share at the same position are constants, and the rest are
variable fields. For example, "Posted by ann in the main forum" and "Posted by bob in the main forum" share a template.
Frequency counts replace Drain's line-by-line merging, so the templates do not depend on row order.

Tokens are ranked per line, so a leaf can hold any number of templates, whatever their relative frequency. Tokens are
counted once, and the number of steps does not depend on the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm.corpus import (
    KEY,
    WORD,
    join_document_results,
    select_keyed_texts,
    materialise,
)
from rentlens.llm.expressions import index_range, let
from rentlens.operators.selection import head_per_group
from rentlens.runtime import interim_stages, broadcast_if_small

WILDCARD = "<*>"
_NUMERIC_TOKEN = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class TemplateMiningConfig:
    """Thresholds for grouping lines into templates and classifying templates as boilerplate.

    Tokens containing a digit are masked unless that leaves the line with no letters, so a row of numbers or a lone URL
    is compared unmasked. The token count and first ``depth`` tokens determine the leaf. A token's support is the number
    of lines in the leaf that have it at the same position, counting each line once per text.

    Each line yields two candidate sets of constants from its tokens with support of at least ``min_docs``: those with
    the highest support and, because a field value can be more frequent than a template, those with the lowest. Each set
    contains the leading tokens and a ``similarity`` fraction of the rest, at least one letter, and all ties with its
    last token. If lines from ``min_docs`` distinct texts yield the same set, their common tokens form a recurring
    template. A line is assigned the lexicographically smallest such template from its own candidates, falling back to
    the smallest that it matches. A line found in ``min_docs`` texts is always recurring, and counts as a single text in
    the steps above so that it does not pull similar lines into a template.

    A text is treated as a near-duplicate if recurring lines make up more than ``copy_share`` of its characters and
    total at least ``copy_chars``. A template is not boilerplate if it recurs only when such texts count separately.
    """

    depth: int = 2
    min_docs: int = 10
    similarity: float = 0.5
    copy_share: float = 1.0
    copy_chars: int = 200

    def __post_init__(self) -> None:
        if self.depth < 1 or self.min_docs < 2 or not 0 <= self.similarity <= 1:
            raise ValueError(
                "depth must be at least 1, min_docs at least 2, and similarity between 0 and 1"
            )


def drop_template_lines(
    docs: DataFrame,
    config: TemplateMiningConfig = TemplateMiningConfig(),
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines matching a recurring template from ``text``, and add ``n_lines`` and ``n_dropped_lines``.

    Lines are split on line feeds, and blank lines are always kept. Exact duplicates of a text count once, so a document
    is not emptied just for having duplicates. Repetition within one text does not make a line recurring. With
    ``keep_first``, each template's lines are kept in the first document that contains it.

    Null texts stay null and, like empty texts, have no lines. Duplicate rows get the same result, ids may be null or
    non-unique, and empty input produces an empty result. Other columns pass through unless an added column has the
    same name.
    """
    with interim_stages():
        lines = _find_boilerplate_lines(docs, config)
        lines_to_drop = (
            _with_document_frequency(lines).filter(~F.col("in_first_doc"))
            if keep_first
            else lines
        )
        line_numbers_by_doc = broadcast_if_small(
            lines_to_drop.groupBy(*KEY).agg(F.collect_set("line_no").alias("at"))
        )
    joined, result_column = join_document_results(docs, line_numbers_by_doc)
    line_numbers = F.col(result_column)["at"]
    text = F.col("text")

    def remove_lines(all_lines: Column) -> Column:
        retained_indices = F.array_except(index_range(F.size(all_lines)), line_numbers)
        return F.array_join(F.transform(retained_indices, lambda i: all_lines[i]), "\n")

    output_columns = {
        "n_lines": F.when(text != "", F.size(F.split(text, "\n")))
        .otherwise(0)
        .cast("bigint"),
        "n_dropped_lines": F.coalesce(F.array_size(line_numbers), F.lit(0)).cast(
            "bigint"
        ),
        "text": F.when(line_numbers.isNull(), text).otherwise(
            let(F.split(text, "\n"), remove_lines)
        ),
    }
    return joined.withColumns(output_columns).drop(result_column)


def find_recurring_lines(
    docs: DataFrame, config: TemplateMiningConfig = TemplateMiningConfig()
) -> DataFrame:
    """Return the document key, zero-based line_no, template, n_docs and in_first_doc of each boilerplate line."""
    return _with_document_frequency(_find_boilerplate_lines(docs, config)).select(
        *KEY, "line_no", "template", "n_docs", "in_first_doc"
    )


def _find_boilerplate_lines(docs: DataFrame, config: TemplateMiningConfig) -> DataFrame:
    """Return the document key, line_no, ``template`` and ``template_id`` of lines matching a recurring template."""
    lines = materialise(_find_candidate_lines(docs, config))
    shapes = materialise(_aggregate_shapes(lines, config))
    recurring_shapes = shapes.filter("recurs").select(
        "shape_id", F.lit(None).cast("string").alias("template")
    )
    templates = (
        _match_templates(shapes, config)
        .union(recurring_shapes)
        .groupBy("shape_id")
        .agg(F.min("template"))
    )
    matched = lines.join(
        broadcast_if_small(templates.toDF("shape_id", "template")), "shape_id"
    )
    templated = matched.withColumn("template", F.coalesce("template", "shape")).drop(
        "shape", "shape_id", "leaf"
    )
    boilerplate = materialise(
        templated.withColumn("template_id", F.xxhash64("template"))
    )
    return (
        boilerplate
        if config.copy_share >= 1
        else _filter_recurring_after_dedup(boilerplate, config)
    )


def _find_candidate_lines(docs: DataFrame, config: TemplateMiningConfig) -> DataFrame:
    """Return the document key, line_no, leaf and masked ``shape`` of lines in leaves with at least ``min_docs`` lines.

    Only these leaves can hold a recurring template, and they cover a small fraction of typical prose. Finding them
    shuffles one hash per line.
    """
    n_tokens = F.regexp_count("line", F.lit(WORD))
    prefix = F.regexp_extract(
        "line", rf"^(?:[\x20\x09-\x0D]*+{WORD}+){{1,{config.depth}}}", 0
    )
    lines = (
        select_keyed_texts(docs)
        .withColumn("text_chars", F.length("text"))
        .select(
            *KEY,
            "text_chars",
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        .filter(F.col("line").rlike(WORD))
        .withColumn(
            "leaf",
            F.xxhash64(n_tokens, _normalise_whitespace(_mask_numeric_tokens(prefix))),
        )
    )
    frequent_leaves = (
        lines.groupBy("leaf")
        .count()
        .filter(F.col("count") >= config.min_docs)
        .select("leaf")
    )
    line, masked = F.col("line"), F.col("masked")
    return (
        lines.join(broadcast_if_small(frequent_leaves), "leaf")
        .withColumns(
            {"masked": _mask_numeric_tokens(line), "line_chars": F.length(line)}
        )
        .withColumn("has_letter", masked.rlike(_LETTER))
        .withColumn(
            "shape",
            _normalise_whitespace(F.when(F.col("has_letter"), masked).otherwise(line)),
        )
        .withColumn("shape_id", F.xxhash64("shape"))
        .drop("line", "masked")
    )


def _mask_numeric_tokens(line: Column) -> Column:
    return F.when(
        line.rlike("[0-9]"), F.regexp_replace(line, _NUMERIC_TOKEN, WILDCARD)
    ).otherwise(line)


def _normalise_whitespace(line: Column) -> Column:
    return F.array_join(F.regexp_extract_all(line, F.lit(WORD), 0), " ")


def _aggregate_shapes(lines: DataFrame, config: TemplateMiningConfig) -> DataFrame:
    """Return each distinct shape, whether it ``recurs`` on its own, and the ``texts`` counted towards its support."""
    shape_text_pairs = lines.select("shape_id", "text_hash").distinct()
    is_recurring = F.count("*") == config.min_docs
    texts = F.when(is_recurring, F.array("shape_id")).otherwise(
        F.collect_list("text_hash")
    )
    capped_pairs = head_per_group(
        shape_text_pairs, ["shape_id"], ["text_hash"], config.min_docs
    )
    shape_support = capped_pairs.groupBy("shape_id").agg(
        is_recurring.alias("recurs"), texts.alias("texts")
    )
    shapes = lines.select("shape_id", "leaf", "shape", "has_letter").dropDuplicates(
        ["shape_id"]
    )
    return shapes.join(shape_support, "shape_id")


def _match_templates(shapes: DataFrame, config: TemplateMiningConfig) -> DataFrame:
    """Return shape_id and ``template`` for each shape's own recurring templates, falling back to all that it matches.

    A shape can only match a template if it contains the template's rarest constant, so that is the join key.
    """
    candidates = materialise(_propose_templates(shapes.filter("has_letter"), config))
    proposals = candidates.withColumn("proposal", F.explode("proposals"))
    doc_counts = (
        proposals.select("proposal", F.explode("texts"))
        .distinct()
        .groupBy("proposal")
        .count()
    )
    matched = proposals.join(
        broadcast_if_small(doc_counts.filter(F.col("count") >= config.min_docs)),
        "proposal",
        "semi",
    )
    templates = materialise(_extract_shared_tokens(matched, shapes))
    direct_matches = matched.join(templates, "proposal").select("shape_id", "template")

    unmatched = candidates.join(matched, "shape_id", "anti").select(
        "shape_id", F.explode("frequent.field").alias("field")
    )
    fallback_pairs = unmatched.join(
        templates.withColumn("field", F.element_at("constants", 1)), "field"
    ).join(candidates, "shape_id")
    return direct_matches.union(
        fallback_pairs.filter(
            F.size(F.array_except("constants", "frequent.field")) == 0
        ).select(*direct_matches.columns)
    )


def _extract_shared_tokens(matched: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return the ``constants`` common to all shapes of each ``proposal``, rarest first, and their ``template``."""
    representative_id = F.min("shape_id").alias("shape_id")
    is_constant = F.min("field") == F.max("field")
    token_stats = F.struct(
        F.min("support"),
        "at",
        F.min("field").alias("field"),
        F.count("*").alias("n_shapes"),
    )
    proposal_tokens = (
        matched.select("proposal", "shape_id", F.inline("frequent"))
        .groupBy("proposal", "at")
        .agg(representative_id, F.when(is_constant, token_stats).alias("place"))
        .groupBy("proposal")
        .agg(
            representative_id,
            F.sort_array(F.collect_list("place")).alias("places"),
            F.max("place.n_shapes").alias("n_all"),
        )
    )
    shared_tokens = F.filter(
        "places", lambda token: token["n_shapes"] == F.col("n_all")
    )
    template = let(shared_tokens["at"], _generalise_shape).alias("template")
    return proposal_tokens.join(shapes, "shape_id").select(
        "proposal", shared_tokens["field"].alias("constants"), template
    )


def _propose_templates(shapes: DataFrame, config: TemplateMiningConfig) -> DataFrame:
    """Return the ``frequent`` fields and candidate template hashes (``proposals``) of shapes with enough such fields.

    A field is a (leaf, position, token) combination.
    """
    fields = shapes.select(
        "shape_id",
        "leaf",
        F.size("texts").alias("n_texts"),
        F.posexplode(F.split("shape", " ")).alias("at", "token"),
    ).select(
        "shape_id",
        "n_texts",
        "at",
        F.xxhash64("leaf", "at", "token").alias("field"),
        F.col("token").rlike(_LETTER).alias("has_letter"),
    )
    field_support = fields.groupBy("field").agg(F.sum("n_texts").alias("support"))
    frequent_fields = fields.join(
        broadcast_if_small(field_support.filter(F.col("support") >= config.min_docs)),
        "field",
    )
    sorted_fields = F.sort_array(
        F.collect_list(F.struct("at", "field", "support", "has_letter"))
    ).alias("frequent")
    n_tokens = F.size(F.split("shape", " "))
    n_constants = F.least(
        n_tokens,
        config.depth
        + F.ceil(config.similarity * (n_tokens - config.depth)).cast("int"),
    )

    def build_proposal(sign: int) -> Column:
        def rank(field: Column) -> Column:
            return (
                F.when(field["at"] < config.depth, 1).otherwise(sign) * field["support"]
            )

        def hash_top_fields(min_rank: Column) -> Column:
            return F.xxhash64(
                F.filter("frequent", lambda field: rank(field) >= min_rank)["field"]
            )

        cutoff_rank = F.get(
            F.sort_array(F.transform("frequent", rank), asc=False),
            F.col("n_constants") - 1,
        )
        max_letter_rank = F.array_max(
            F.transform(
                "frequent", lambda field: F.when(field["has_letter"], rank(field))
            )
        )
        return let(F.least(cutoff_rank, max_letter_rank), hash_top_fields)

    return (
        frequent_fields.groupBy("shape_id")
        .agg(sorted_fields)
        .join(
            shapes.select("shape_id", "texts", n_constants.alias("n_constants")),
            "shape_id",
        )
        .filter(
            (F.size("frequent") >= F.col("n_constants"))
            & F.array_max("frequent.has_letter")
        )
        .withColumn(
            "proposals",
            F.array_distinct(F.array(build_proposal(1), build_proposal(-1))),
        )
    )


def _generalise_shape(positions: Column) -> Column:
    """Replace every token in ``shape`` with a wildcard, except those at the given positions."""

    def make_field(position: Column, token: Column) -> Column:
        return F.struct(position.alias("position"), token.alias("token"))

    def render_template(tokens: Column) -> Column:
        constants = F.transform(positions, lambda i: make_field(i, tokens[i]))
        wildcards = F.transform(
            F.array_except(index_range(F.size(tokens)), positions),
            lambda i: make_field(i, F.lit(WILDCARD)),
        )
        return F.array_join(F.sort_array(F.concat(constants, wildcards))["token"], " ")

    return let(F.split("shape", " "), render_template)


def _filter_recurring_after_dedup(
    lines: DataFrame, config: TemplateMiningConfig
) -> DataFrame:
    """Keep lines whose template still recurs when all near-duplicates containing it count as one text."""
    recurring_chars = F.sum("line_chars")
    is_copy = F.col("is_copy")
    is_near_duplicate = (recurring_chars > config.copy_share * F.max("text_chars")) & (
        recurring_chars >= config.copy_chars
    )
    texts = (
        lines.select("text_hash", "text_chars", "line_no", "line_chars", "template_id")
        .distinct()
        .groupBy("text_hash")
        .agg(
            is_near_duplicate.alias("is_copy"),
            F.collect_set("template_id").alias("templates"),
        )
    )
    texts_by_template = texts.select(
        is_copy, F.explode("templates").alias("template_id")
    ).groupBy("template_id")
    template_flags = texts_by_template.agg(
        (F.bool_or(is_copy) & (F.count_if(~is_copy) + 1 < config.min_docs)).alias(
            "is_body"
        )
    )
    return lines.join(
        broadcast_if_small(template_flags.filter("is_body")), "template_id", "anti"
    )


def _with_document_frequency(lines: DataFrame) -> DataFrame:
    """Add ``n_docs``, the template's distinct text count, and ``in_first_doc``, true for lines in its first document."""
    aggregates = F.count_distinct("text_hash").alias("n_docs"), F.min(
        F.struct(*KEY)
    ).alias("first")
    template_stats = (
        lines.groupBy("template_id")
        .agg(*aggregates)
        .select("template_id", "n_docs", "first.*")
    )
    joined = lines.join(
        broadcast_if_small(
            template_stats.toDF("template_id", "n_docs", "first_order", "first_hash")
        ),
        "template_id",
    )
    in_first_doc = (F.col("doc_order") == F.col("first_order")) & (
        F.col("text_hash") == F.col("first_hash")
    )
    return joined.withColumn("in_first_doc", in_first_doc)
