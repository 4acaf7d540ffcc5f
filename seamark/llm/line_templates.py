"""Remove boilerplate lines with log-parser-style template mining, using only built-in Spark functions.

Lines are grouped into the leaves of a fixed-depth parse tree: first by token count, then by each leading token. Tokens
containing a digit are masked as wildcards up front. Within a leaf, tokens are counted at each remaining position. A
line keeps as constants the tokens whose support is comparable to that of its more frequent half, and the rest become
wildcards. A frequent value of a variable field initially looks like a constant, so each resulting shape also counts
towards more general ones. A template that recurs across documents is boilerplate, as is a long line that appears
verbatim in an earlier text.

Short lines have too few remaining tokens for this approach. Their leading tokens also count as constants, and tokens
are counted across all lines of the same length.

A leaf's lines are never collected in one task. Every step is a count with map-side aggregation, or a join to one.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamark.llm.columns import document_key, unwrap_rows, wrap_rows
from seamark.operators.joins import lookup, bitmap_prefilter
from seamark.sources.tables import materialize

WILDCARD = "<*>"

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_TOKEN_WITH_DIGIT = rf"(?<![^{_WHITESPACE_CHARS}])[^{_WHITESPACE_CHARS}0-9]*+[0-9][^{_WHITESPACE_CHARS}]*+"
_MIN_CONSTANT_TOKENS = 2
_MIN_COHESION = 0.5
_NEAR_DUPLICATE_THRESHOLD = 0.8
_FIRST_DOCUMENT_AGG = (
    "min_by(identity, struct(identity.doc_id is null, identity)) as first"
)


class TemplateRules(NamedTuple):
    """Parameters for template mining.

    Attributes:
        min_documents: Number of documents that must contain a template for it to count as recurring.
        depth: Number of leading tokens that determine a line's leaf.
        similarity: Minimum fraction of the remaining tokens that must stay constant.
        long_tokens: Minimum token count of a long line. Long lines do not repeat by chance, so they count as
            recurring once two different texts contain them.
        min_short_lines: Number of short lines required to treat a word as a variable field, since short lines
            often match by chance.
    """

    min_documents: int = 5
    depth: int = 2
    similarity: float = 0.5
    long_tokens: int = 6
    min_short_lines: int = 20


def drop_template_lines(
    docs: DataFrame,
    rules: TemplateRules = TemplateRules(),
    keep_first: bool = False,
    spare_near_copies: bool = False,
) -> DataFrame:
    """Remove lines that match a recurring template from `text`, and add `n_lines` and `n_dropped`.

    A long line too rare to form a template is kept only in the first text containing it and in that text's exact
    duplicates. With `spare_near_copies` it is also kept in near-duplicates, so later deduplication still detects them.

    With `keep_first`, the document with the smallest id keeps its lines for each template, so one copy of a heavily
    duplicated text is retained. Lines are split on LF, and blank lines are always kept. Null and empty texts have no
    lines, and null stays null. Rows with the same id and text count as one document and get the same result. Otherwise,
    rows with null or duplicate ids count as separate documents, with null ids ordered last.
    """
    line_keys = materialize(_lines(docs, rules).drop("tokens"), "keys")
    lines = _find_template_lines(docs, line_keys, rules)
    duplicates = _find_long_duplicate_lines(line_keys)
    lines = lines.filter("identity != first") if keep_first else lines
    duplicates = (
        _exclude_near_duplicates(materialize(duplicates, "repeats"), docs)
        if spare_near_copies
        else duplicates
    )
    lines = lines.select("identity", "line_no").union(
        duplicates.select("identity", "line_no")
    )
    dropped = materialize(
        lines.groupBy("identity").agg(F.collect_set("line_no").alias("dropped")),
        "dropped",
    )
    annotated = lookup(
        wrap_rows(docs, identity=document_key()), dropped, ["identity"], like=dropped
    )
    annotated = annotated.withColumn("lines", F.split("row.text", "\n"))
    kept_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), dropped), line_no -> lines[line_no])"
    return unwrap_rows(
        annotated,
        {
            "text": F.expr(
                rf"if(dropped is null, row.text, array_join({kept_lines_sql}, '\n'))"
            ),
            "n_lines": F.expr("bigint(if(row.text != '', size(lines), 0))"),
            "n_dropped": F.expr("bigint(if(dropped is null, 0, size(dropped)))"),
        },
    )


def find_recurring_templates(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return each recurring `template`, with `<*>` for its variable fields, and its `n_documents`."""
    return (
        _find_template_lines(docs, _lines(docs, rules), rules)
        .select("template", "n_documents")
        .distinct()
    )


def _find_template_lines(
    docs: DataFrame, line_keys: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return the `identity` and `line_no` of each line that matches a recurring template.

    Each row also has the `template`, its `n_documents`, and the key of the `first` document containing it.
    """
    lines = materialize(_get_frequent_leaf_lines(docs, line_keys, rules), "lines")
    forms = lines.groupBy("leaf", "form").agg(F.count("*").alias("n_lines"))
    templates = materialize(
        _assign_templates(materialize(forms, "forms"), rules), "templates"
    )

    matches = lines.select("identity", "line_no", "form_id")
    matches = lookup(
        matches, templates.select("form_id", "template_id"), ["form_id"], "inner"
    ).drop("form_id")
    matches = materialize(matches, "places")
    agg_exprs = ["count(*) as n_documents", _FIRST_DOCUMENT_AGG]
    recurring = (
        matches.select("template_id", "identity")
        .distinct()
        .groupBy("template_id")
        .agg(*map(F.expr, agg_exprs))
    )
    recurring = recurring.filter(F.col("n_documents") >= rules.min_documents)
    template_texts = templates.groupBy("template_id").agg(
        F.min("template").alias("template")
    )
    recurring = materialize(
        recurring.join(template_texts, "template_id", "left"), "recurring"
    )
    return lookup(matches, recurring, ["template_id"], "inner")


def _find_long_duplicate_lines(line_keys: DataFrame) -> DataFrame:
    """Return the `identity` and `line_no` of each long line whose `first` document has a different text."""
    lines = line_keys.filter("long_hash is not null")
    shared = lines.groupBy("long_hash").agg(
        F.expr("min(identity.text_hash) != max(identity.text_hash) as is_shared")
    )
    lines = materialize(
        bitmap_prefilter(lines, shared.filter("is_shared"), "long_hash"), "shared"
    )
    first_docs = materialize(
        lines.groupBy("leaf", "long_hash").agg(F.expr(_FIRST_DOCUMENT_AGG)), "firsts"
    )
    return lookup(lines, first_docs, ["leaf", "long_hash"], "inner").filter(
        "identity.text_hash != first.text_hash"
    )


def _exclude_near_duplicates(duplicates: DataFrame, docs: DataFrame) -> DataFrame:
    """Return duplicate lines whose document is not a near-duplicate of `first`, by word-level Jaccard similarity."""
    pairs = duplicates.select("identity", "first").distinct()
    doc_keys = duplicates.selectExpr("explode(array(identity, first)) as identity")
    texts = bitmap_prefilter(
        docs.select(document_key().alias("identity"), "text"), doc_keys, "identity"
    ).distinct()
    words = materialize(
        texts.select(
            "identity", F.array_distinct(_tokenize(F.col("text"))).alias("words")
        ),
        "words",
    )
    pairs = lookup(pairs, words.toDF("first", "first_words"), ["first"], "inner").join(
        words, "identity"
    )
    similarity = F.size(F.array_intersect("words", "first_words")) / F.size(
        F.array_union("words", "first_words")
    )
    return duplicates.join(
        pairs.filter(similarity < _NEAR_DUPLICATE_THRESHOLD),
        ["identity", "first"],
        "left_semi",
    )


def _tokenize(line: Column) -> Column:
    """Split on whitespace, normalising it first because splitting on a space is several times faster than a regex."""
    return F.array_remove(F.split(F.regexp_replace(line, r"[\x09-\x0D]", " "), " "), "")


def _mask_numeric_tokens(tokens: Column) -> Column:
    return F.regexp_replace(F.array_join(tokens, " "), _TOKEN_WITH_DIGIT, WILDCARD)


def _is_short(rules: TemplateRules) -> Column:
    """Check whether there are non-leading `tokens`, but too few for a variable field plus the required constants."""
    return F.size("tokens").between(rules.depth + 1, rules.depth + _MIN_CONSTANT_TOKENS)


def _lines(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return `identity`, `line_no`, `tokens` and `leaf` for each non-blank line, plus `long_hash` for long lines.

    `peers` is the grouping key for token counts: the line's leaf, or a single key shared by all short lines.
    """
    lines = docs.select(
        document_key().alias("identity"), F.split("text", "\n").alias("lines")
    )
    lines = lines.select(
        "identity",
        F.posexplode(F.transform("lines", _tokenize)).alias("line_no", "tokens"),
    )
    leaf = F.xxhash64(
        F.size("tokens"), _mask_numeric_tokens(F.slice("tokens", 1, rules.depth))
    )
    long_hash = F.when(F.size("tokens") >= rules.long_tokens, F.xxhash64("tokens"))
    lines = lines.filter("size(tokens) > 0").withColumns(
        {"leaf": leaf, "long_hash": long_hash}
    )
    return lines.withColumn(
        "peers", F.when(_is_short(rules), 0).otherwise(F.col("leaf"))
    )


def _get_frequent_leaf_lines(
    docs: DataFrame, line_keys: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return each line's `form` (its text with numeric tokens masked), pruning most lines in small `peers` groups."""
    frequent_groups = (
        line_keys.groupBy("peers").count().filter(F.col("count") >= rules.min_documents)
    )
    lines = bitmap_prefilter(_lines(docs, rules), frequent_groups, "peers")
    lines = lines.select(
        "identity",
        "line_no",
        "leaf",
        _mask_numeric_tokens(F.col("tokens")).alias("form"),
    )
    return lines.withColumn("form_id", _line_key("form"))


def _line_key(*line: str) -> Column:
    return F.struct("leaf", F.xxhash64(*line).alias("line_hash"))


def _assign_templates(forms: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return `form_id`, `template` and `template_id` for the forms whose template has enough lines to recur.

    A form that shares no template with other forms is used as its own template.
    """
    forms = forms.withColumns(
        {"form_id": _line_key("form"), "tokens": F.split("form", " ")}
    )
    shapes = materialize(
        _extract_shapes(forms.filter(~_is_short(rules)), rules), "shapes"
    )
    totals = shapes.filter("shape is not null").groupBy(
        "shape_id", "shape", "constants"
    )
    totals = materialize(totals.agg(F.sum("n_lines").alias("n_lines")), "totals")
    templates = lookup(
        shapes,
        materialize(_select_shape_templates(totals, rules), "general"),
        ["shape_id"],
    )
    short_forms = forms.filter(_is_short(rules))
    short_forms = short_forms.join(
        _find_short_templates(short_forms, rules), "form_id", "left"
    ).select("leaf", "form", "n_lines", "template")
    templates = templates.select(short_forms.columns).union(short_forms)
    templates = templates.filter(
        f"template is not null or n_lines >= {rules.min_documents}"
    )
    templates = templates.withColumn("template", F.coalesce("template", "form"))
    return templates.select(
        _line_key("form").alias("form_id"),
        "template",
        _line_key("template").alias("template_id"),
    )


def _find_short_templates(forms: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the `template` of each short `form_id` that has one, trying every span of non-leading tokens as wildcards.

    Each variable field must have many distinct values, and the template must cover at least half of the same-length
    forms that have its rarest token at that position. Forms are counted instead of lines, so a single frequent line
    can neither create nor suppress a template.
    """
    tokens = forms.selectExpr(
        "form_id", "n_lines", "tokens", "posexplode(tokens) as (place, token)"
    )
    tokens = tokens.filter(F.col("token") != WILDCARD).withColumn(
        "field", F.xxhash64(F.size("tokens"), "place", "token")
    )
    token_support = materialize(
        tokens.groupBy("field").agg(F.count("*").alias("support")), "fields"
    )
    candidates = lookup(tokens, token_support, ["field"], "inner").groupBy(
        "form_id", "n_lines", "tokens"
    )
    candidates = candidates.agg(F.expr("collect_list(struct(place, support)) as words"))
    candidates = candidates.selectExpr(
        "*",
        "form_id.leaf",
        f"explode(sequence({rules.depth}, size(tokens) - 1)) as low",
    )
    candidates = candidates.selectExpr(
        "*", "explode(sequence(low, size(tokens) - 1)) as high"
    ).selectExpr(
        "*",
        f"array_join(transform(tokens, (it, at) -> if(at between low and high, '{WILDCARD}', it)), ' ') as template",
        "filter(words, it -> it.place not between low and high).support as supports",
    )
    candidates = candidates.filter(
        f"size(supports) >= greatest({_MIN_CONSTANT_TOKENS}, {rules.similarity} * size(tokens))"
    )
    candidates = candidates.withColumns(
        {"template_id": _line_key("template"), "rarest": F.array_min("supports")}
    )
    candidates = materialize(
        candidates.filter(F.col("rarest") >= rules.min_documents).drop(
            "words", "supports"
        ),
        "tried",
    )
    n_values = F.expr(
        "least(count(distinct tokens[low]), count(distinct tokens[high])) as n_values"
    )
    totals = candidates.groupBy("template_id").agg(
        F.count("*").alias("n_forms"), F.sum("n_lines").alias("total"), n_values
    )
    totals = materialize(
        totals.filter(
            f"n_values >= {rules.min_documents} and total >= {rules.min_short_lines}"
        ),
        "totals",
    )
    accepted = lookup(candidates, totals, ["template_id"], "inner").filter(
        F.col("n_forms") >= _MIN_COHESION * F.col("rarest")
    )
    return accepted.groupBy("form_id").agg(
        F.expr("max_by(template, struct(n_forms, template)) as template")
    )


def _required_constant_count(rules: TemplateRules) -> str:
    """Return SQL for the number of non-leading `tokens` that must stay constant."""
    return f"greatest({_MIN_CONSTANT_TOKENS}, int(ceil({rules.similarity} * (size(tokens) - {rules.depth}))))"


def _mask_tokens_except(positions: str, rules: TemplateRules) -> str:
    """Return SQL that joins `tokens` into a line, masking all but the leading tokens and those at `positions`."""
    constant_positions = f"sequence(0, {rules.depth} - 1) || {positions}"
    variable_positions = (
        f"array_except(sequence({rules.depth}, size(tokens) - 1), {positions})"
    )
    return f"""array_join(sort_array(transform({constant_positions}, at -> struct(at, tokens[at] as token))
        || transform({variable_positions}, at -> struct(at, '{WILDCARD}' as token))).token, ' ')"""


def _extract_shapes(forms: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return each form's `constants` and `shape`, which masks all other tokens and is null with too few constants."""
    shapes = forms.join(_find_frequent_tokens(forms, rules), "form_id", "left")
    shapes = shapes.withColumn(
        "usual",
        F.expr(f"try_element_at(ranked, {_required_constant_count(rules)}).support"),
    )
    shapes = shapes.withColumn(
        "constants", F.expr("filter(ranked, field -> 2 * field.support > usual)")
    )
    shapes = shapes.filter(f"usual is not null or n_lines >= {rules.min_documents}")
    shape_sql = f"if(usual is null, null, {_mask_tokens_except('constants.place', rules)}) as shape"
    shapes = shapes.selectExpr("leaf", "form", "n_lines", "constants", shape_sql)
    return shapes.withColumn("shape_id", _line_key("shape", "constants"))


def _select_shape_templates(shapes: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the `template` of each `shape_id` that has one, choosing the cohesive core that covers the most lines.

    A core is cohesive if the shapes that share it cover at least half of the lines containing its rarest constant. This
    distinguishes templates from frequent words that unrelated sentences in a leaf share by chance.
    """
    shapes = shapes.withColumn("tokens", F.split("shape", " "))
    cores = materialize(_generate_candidate_cores(shapes, rules), "cores")
    totals = materialize(
        cores.groupBy("core_id").agg(F.sum("n_lines").alias("core_lines")), "totals"
    )
    is_cohesive = F.col("core_lines") >= F.greatest(
        _MIN_COHESION * F.col("rarest"), F.lit(rules.min_documents)
    )
    best_cores = (
        lookup(cores, totals, ["core_id"], "inner")
        .filter(is_cohesive)
        .groupBy("shape_id")
    )
    best_cores = best_cores.agg(
        F.expr("max_by(places, struct(core_lines, size(places), core_id)) as places")
    )
    return shapes.join(best_cores, "shape_id").selectExpr(
        "shape_id", f"{_mask_tokens_except('places', rules)} as template"
    )


def _generate_candidate_cores(shapes: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return each shape's cores: the positions of all its constants, and of the subsets left by pruning the weakest.

    Constants are pruned in two orders. A frequent field value has lower `support` than its template's true constants.
    If several templates in a leaf share the value its support may be higher, but then its position has lower
    `firmness`, the number of lines with any constant there. Both orders are consistent within a leaf, so the shapes of
    a template produce a common core without pairwise comparison.
    """
    shape_cols = ["shape_id", "n_lines", "needed"]
    fields = f"""inline(transform(constants, it -> struct(it.support, it.place,
        if(tokens[it.place] = '{WILDCARD}', 0L, xxhash64(it.place, tokens[it.place])) as field)))"""
    fields = shapes.withColumn(
        "needed", F.expr(_required_constant_count(rules))
    ).selectExpr(*shape_cols, "shape_id.leaf", fields)
    position_support = materialize(
        fields.groupBy("leaf", "place").agg(F.sum("n_lines").alias("firmness")),
        "firmness",
    )
    scored = lookup(fields, position_support, ["leaf", "place"], "inner").groupBy(
        *shape_cols
    )
    scored = scored.agg(
        F.expr("collect_list(struct(place, field, support, firmness)) as constants")
    )
    thresholds_sql = """inline(array_union(
        transform(constants, it -> struct(it.support as least_support, 0L as least_firmness)),
        transform(constants, it -> struct(0L as least_support, it.firmness as least_firmness))))"""
    constants_sql = "sort_array(filter(constants, it -> it.support >= least_support and it.firmness >= least_firmness)) as kept"
    cores = (
        scored.selectExpr("*", thresholds_sql)
        .selectExpr(*shape_cols, constants_sql)
        .filter("size(kept) >= needed")
    )
    core_id = F.expr(
        "struct(shape_id.leaf, xxhash64(array_remove(kept.field, 0L)) as core_hash) as core_id"
    )
    cores = cores.select("shape_id", "n_lines", core_id, "kept").groupBy(
        "shape_id", "n_lines", "core_id"
    )
    return cores.agg(
        F.min("kept.place").alias("places"),
        F.min(F.array_min("kept.support")).alias("rarest"),
    )


def _find_frequent_tokens(forms: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return, per `form_id`, the `place` and `support` of its tokens that are frequent in its leaf, `ranked` by support."""
    fields = forms.select(
        "form_id", "n_lines", F.posexplode(F.split("form", " ")).alias("place", "token")
    )
    fields = fields.filter(F.col("place") >= rules.depth)
    fields = fields.select(
        "form_id",
        "n_lines",
        "place",
        F.xxhash64("form_id.leaf", "place", "token").alias("field"),
    )
    frequent = fields.groupBy("field").agg(
        F.sum("n_lines").alias("support"), F.count("*").alias("n_forms")
    )
    frequent = materialize(
        frequent.filter(f"support >= {rules.min_documents} and n_forms > 1").drop(
            "n_forms"
        ),
        "fields",
    )
    token_support = lookup(
        materialize(
            bitmap_prefilter(fields.drop("n_lines"), frequent, "field"), "fields"
        ),
        frequent,
        ["field"],
        "inner",
    )
    ranked = F.sort_array(F.collect_list(F.struct("support", "place")), asc=False)
    return token_support.groupBy("form_id").agg(ranked.alias("ranked"))
