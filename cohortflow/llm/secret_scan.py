"""Secret detection and redaction, entirely in Spark SQL and without a shuffle.

A broad regex extracts candidates. Most long random-looking strings are digests, IDs or names, so a random forest
classifies each candidate by its format, file path and surrounding text. The forest is trained with MLlib on labelled
findings and compiled into a single SQL expression.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, monotonically_increasing_id

from cohortflow.functions.columns import as_column, literal, quote
from cohortflow.llm.documents import bounded_sample, valid_utf8_text
from cohortflow.runtime import checkpoint

CONTEXT_CHARACTERS = 40
REDACTION = "[REDACTED]"

# Keywords and prefixes used by the candidate pattern and the features.
CREDENTIAL_WORDS = "key|token|secret|password|passwd|pwd|credential|auth|bearer"
PASSWORD_WORDS = "password|passwd|pwd"
PLACEHOLDER_PATTERN = (
    r"^(true|false|none|null|nil|str|string|required)$|^[<{]|^\$[{(]|your|_here$"
)
NON_SECRET_WORDS = r"commit|sha\d|md5|hash|checksum|digest|uuid|(?<![a-z])id\b|etag|integrity|base64|example"
ISSUER_PREFIXES = "AKIA|ASIA|AIza|eyJ|gh[opsu]_|github_pat_|glpat-|npm_|[rs]k_live_|sk-|xox[abps]-|-----BEGIN"
SAMPLE_PATHS = r"test|example|sample|fixture|mock|docs?/|\.md$|\block\b"
CONFIG_PATHS = (
    r"\.env|config|settings|secret|credential|deploy|\.(ini|toml|ya?ml|properties|pem)$"
)

# 16 or more key characters with a digit or mixed case. After a credential keyword, "=" is assignment, not padding.
_PADDING = rf"(?<!(?i:{CREDENTIAL_WORDS}))==?(?![\w+/-])"
_KEY = r"(?=[\w+/-]{16})(?=[\w+/-]*?(?:[0-9]|[a-z][A-Z]))[\w+/-]++(?:\.[\w+/-]{16,}+)*+"
_WEB_TOKEN = r"eyJ[\w-]++(?:\.\.?+[\w-]++)++"
# A PEM private key, up to its END line or, if truncated, its last full line.
_PEM_BODY = r"(?:[^-]++|-(?!----))*+-----END [A-Z0-9 ]++-----|(?:(?:\s|\\[rn])++[\w+/=]{16,}+)++"
_PRIVATE_KEY = (
    rf"-----BEGIN (?:[A-Z0-9]++ ){{0,3}}PRIVATE KEY(?: BLOCK)?-----(?:{_PEM_BODY})"
)
_KEY_LIKE = rf"(?<![\w+/-])(?:{_WEB_TOKEN}|{_KEY})(?:{_PADDING})?"
# Any value assigned to a credential keyword: the full quoted string or, if unquoted, up to the next whitespace.
_ASSIGNMENT = rf"""(?<=\w)(?=["']?\h*+[:=])(?<=(?i:{CREDENTIAL_WORDS}))["']?\h*+(?>=>|[:=]=*)\h*+["']?"""
_QUOTED_VALUE = "|".join(
    rf"(?<={quote_char})(?:[^{quote_char}\\\n]++|\\.)++(?={quote_char})"
    for quote_char in "\"'"
)
_ASSIGNED_VALUE = rf"""(?!\[)(?:{_PRIVATE_KEY}|{_QUOTED_VALUE}|[^\s"']*[^\s"',.;])"""
# A password in a URL. A key-like username is itself a candidate, so \G resumes matching from its end. In that case the
# @ must occur within a few colons; otherwise a long run of colon-separated keys would be rescanned once per key.
_USER_NAME = rf"""(?:(?!{_KEY_LIKE})[^\s/:="'])*+:"""
_AT_SIGN_LOOKAHEAD = r"""(?=(?:[^\s/:"'@]*+:){0,8}+[^\s/:"'@]*+@)"""
_URL_USER = (
    rf"(?::(?!{_KEY_LIKE})//{_USER_NAME}|\G(?!\A){_USER_NAME}{_AT_SIGN_LOOKAHEAD})"
)
_URL_PASSWORD = r"""(?!\[)[^\s/"']+(?=@)"""

# Lookbehinds must have bounded length, so a match includes the prefix before its value. Empty groups tag the match type.
CANDIDATE_PATTERN = (
    rf"({_ASSIGNMENT}(?<assigned>)|{_URL_USER}(?<url>)|)"
    rf"(\k<assigned>{_ASSIGNED_VALUE}|\k<url>{_URL_PASSWORD}|{_PRIVATE_KEY}|{_KEY_LIKE})"
)
_LEAD_GROUP, _VALUE_GROUP = 1, 4


@dataclass(frozen=True)
class SecretForest:
    """A trained model: its dictionary of known words, and SQL for the fraction of trees that flag ``features`` as secret."""

    dictionary: Sequence[str]
    vote_sql: str


def train_secret_forest(
    findings: DataFrame,
    dictionary: Sequence[str],
    *,
    trees: int = 24,
    depth: int = 12,
    max_findings: int = 200_000,
    seed: int = 0,
) -> SecretForest:
    """Train on at most ``max_findings`` labelled rows of ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    ``before`` and ``after`` are the text around the value. Null contexts and paths are treated as empty, and rows without
    a value or a label are ignored. Rows are not deduplicated. Raises ``ValueError`` unless both classes are present.
    """
    columns = ["value", "before", "after", "path"]
    labelled = findings.where("value != '' AND is_secret IS NOT NULL").selectExpr(
        *(f"nvl(string({name}), '') AS {name}" for name in columns),
        "double(is_secret) AS label",
    )
    features = expr(build_features_sql(*columns, dictionary)).alias("features")
    indexed = labelled.withColumn("number", monotonically_increasing_id())
    training_data = checkpoint(
        bounded_sample(indexed, max_findings, "number").select(features, "label")
    )
    if tuple(training_data.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        raise ValueError("The findings must include both secrets and false alarms.")
    classifier = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=seed
    )
    model = classifier.fit(
        training_data.withColumn("features", array_to_vector("features"))
    )
    return SecretForest(dictionary, build_votes_sql(model))


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_column: str | None = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return every row with secrets redacted from ``text`` and all candidates listed in ``findings``.

    Each finding has a zero-based ``start`` and a ``length`` in code points of the original text, the forest's ``score``,
    and ``is_secret``, which is true at or above ``threshold``. It never contains the matched value. ``path_column``
    optionally names the column holding each document's source path.

    Text without secrets, including null, is unchanged. A null path is treated as empty. Duplicate rows get identical
    results, and empty input returns no rows.
    """
    input_docs = docs.drop("findings")
    columns = _restore_input_columns(input_docs.columns, {"text": "redacted"})
    return _scan(input_docs, forest, path_column, threshold).selectExpr(
        *columns, "findings"
    )


def redact_documents(
    docs: DataFrame,
    forest: SecretForest,
    path_column: str | None = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Redact like ``scan_secrets``, but return only the input columns. ``n_chars`` is recomputed for redacted rows."""
    columns = _restore_input_columns(
        docs.columns, {"text": "redacted", "n_chars": "length(redacted)"}
    )
    return _scan(docs, forest, path_column, threshold).selectExpr(*columns)


def _restore_input_columns(
    names: Sequence[str], overrides: Mapping[str, str]
) -> Iterator[str]:
    """Yield SQL that restores the column names after ``_scan``, applying ``overrides`` to rows that contain a secret."""
    for i, name in enumerate(names):
        if name in overrides:
            yield f"IF(array_contains(findings.is_secret, true), {overrides[name]}, column_{i}) AS {quote(name)}"
        else:
            yield f"column_{i} AS {quote(name)}"


def _scan(
    docs: DataFrame, forest: SecretForest, path_column: str | None, threshold: float
) -> DataFrame:
    """Compute ``findings`` and the ``redacted`` text. Input columns are aliased by position to avoid name collisions."""
    aliased_columns = [
        as_column(name).alias(f"column_{i}") for i, name in enumerate(docs.columns)
    ]
    source_path = (
        coalesce(as_column(path_column).cast("string"), lit(""))
        if path_column
        else lit("")
    )
    df = docs.select(*aliased_columns, valid_utf8_text(), source_path.alias("path"))

    # The text splits into gaps[0], candidates[0], gaps[1] and so on. End offsets are prefix sums, computed in log n passes.
    before_sql = f"concat(right(nvl(get(candidates, at - 1), ''), {CONTEXT_CHARACTERS}), gaps[at])"
    features_sql = build_features_sql(
        "value", before_sql, "gaps[at + 1]", "path", forest.dictionary
    )
    prefixes_sql = (
        f"regexp_extract_all(text, {literal(CANDIDATE_PATTERN)}, {_LEAD_GROUP})"
    )
    gaps_sql = f"zip_with(split(text, {literal(CANDIDATE_PATTERN)}), {prefixes_sql}, (gap, lead) -> concat(gap, nvl(lead, '')))"
    steps = {
        "candidates": f"regexp_extract_all(text, {literal(CANDIDATE_PATTERN)}, {_VALUE_GROUP})",
        "gaps": f"IF(size(candidates) = 0, array(), {gaps_sql})",
        "scores": f"transform(transform(candidates, (value, at) -> {features_sql}), features -> {forest.vote_sql})",
        "ends": """aggregate(sequence(0, int(log2(size(candidates) + 1))),
            transform(candidates, (value, at) -> length(gaps[at]) + length(value)),
            (sums, level) -> transform(sums, (own, at) -> own + nvl(get(sums, at - shiftleft(1, level)), 0)))""",
        "findings": f"""transform(candidates, (value, at) -> named_struct('start', ends[at] - length(value),
            'length', length(value), 'score', scores[at], 'is_secret', scores[at] >= {literal(threshold)}))""",
    }
    for name, sql in steps.items():
        # explode() stops the optimizer from inlining a step into downstream lambdas, which would rerun it per element.
        df = df.selectExpr("*", f"explode(array({sql})) AS {name}")

    masked_sql = f"zip_with(candidates, findings, (value, found) -> IF(found.is_secret, {literal(REDACTION)}, value))"
    segments_sql = (
        f"zip_with(gaps, {masked_sql}, (gap, value) -> concat(gap, nvl(value, '')))"
    )
    return df.withColumn("redacted", expr(f"array_join({segments_sql}, '')"))


def build_features_sql(
    value: str, before: str, after: str, path: str, dictionary: Sequence[str]
) -> str:
    """Build SQL for the feature array from the four given expressions. Used for both training and scanning."""

    def match_ratio_sql(pattern: str) -> str:
        return f"regexp_count({value}, {literal(pattern)}) / length({value})"

    def match_flag_sql(text: str, pattern: str) -> str:
        return f"double(regexp_like({text}, {literal(pattern)}))"

    before = f"regexp_replace({before}, {literal(r'\h{2,}')}, ' ')"
    before = f"lower(right({before}, {CONTEXT_CHARACTERS}))"
    after = f"lower(left({after}, {CONTEXT_CHARACTERS}))"
    tokens_sql = f"regexp_extract_all({value}, '[A-Z]?[a-z]+|[A-Z]+(?![a-z])', 0)"
    in_dictionary_sql = f"lower(part) IN ({', '.join(map(literal, ['', *dictionary]))})"
    features = {
        "length": f"double(length({value}))",
        "variety": f"size(array_distinct(split({value}, ''))) / length({value})",
        "digits": match_ratio_sql("[0-9]"),
        "capitals": match_ratio_sql("[A-Z]"),
        "symbols": match_ratio_sql("[^A-Za-z0-9]"),
        "hexadecimal": match_ratio_sql("[A-Fa-f0-9]"),
        "changes of character class": match_ratio_sql(
            "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"
        ),
        "doubled characters": match_ratio_sql(r"(.)(?=\1)"),
        "dictionary coverage": f"length(array_join(filter({tokens_sql}, part -> {in_dictionary_sql}), '')) / length({value})",
        "issuer prefix": match_flag_sql(value, f"^({ISSUER_PREFIXES})"),
        "placeholder": match_flag_sql(f"lower({value})", PLACEHOLDER_PATTERN),
        "sample path": match_flag_sql(f"lower({path})", SAMPLE_PATHS),
        "settings path": match_flag_sql(f"lower({path})", CONFIG_PATHS),
        "credential word just before": match_flag_sql(
            before, rf"({CREDENTIAL_WORDS})( is)?\W*$"
        ),
        "password word just before": match_flag_sql(
            before, rf"({PASSWORD_WORDS})( is)?\W*$"
        ),
        "harmless word just before": match_flag_sql(
            before, rf"({NON_SECRET_WORDS})\w*\W*$"
        ),
        "harmless word after": match_flag_sql(after, NON_SECRET_WORDS),
        "assigned": match_flag_sql(before, r"[:=]\W*$"),
        "quoted": match_flag_sql(before, "[\"']$"),
        "between user and host": f"double(endswith({before}, ':') AND startswith({after}, '@'))",
    }
    return f"array({', '.join(features.values())})"


def build_votes_sql(forest: RandomForestClassificationModel) -> str:
    """Build SQL for the fraction of a fitted forest's trees that predict 1 for the ``features`` array."""
    votes = [
        _build_tree_sql(iter(tree.toDebugString.splitlines()[1:]))
        for tree in forest.trees
    ]
    return f"({' + '.join(votes)}) / {len(votes)}"


def _build_tree_sql(lines: Iterator[str]) -> str:
    """Convert the next node of an MLlib tree's debug string to SQL: a "Predict" leaf, or "If" and "Else" subtrees."""
    line = next(lines)
    if not (split := re.search(r"If \(feature (\d+) <= (.+)\)", line)):
        return str(round(float(line.split()[-1])))
    left = _build_tree_sql(lines)
    _ = next(lines)
    right = _build_tree_sql(lines)
    return f"IF(features[{split[1]}] <= {literal(float(split[2]))}, {left}, {right})"
