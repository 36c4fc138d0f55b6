"""Synthetic labelled findings to bootstrap the secret-detection random forest until a team has its own reviewed data.

Every value is generated from a hash of the row id, in a publicly documented format. None is a real credential.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cohortflow.functions.columns import literal, with_sql
from cohortflow.runtime import checkpoint


def _draw(salt: str, num_choices: int) -> str:
    return f"pmod(hash(id, {literal(salt)}), {num_choices})"


def _choose_expression(salt: str, *expressions: str) -> str:
    return f"get(array({', '.join(expressions)}), {_draw(salt, len(expressions))})"


def _choose_literal(salt: str, *values: str) -> str:
    return _choose_expression(salt, *map(literal, values))


_WORDS = "access account build client data default file get image new read server user value".split()

# Intermediate columns as SQL expressions. Each stage can reference the row id and the columns of earlier stages.
_COLUMN_STAGES = [
    {
        **{
            name: _choose_literal(name, *_WORDS)
            for name in ("first", "second", "third", "near", "next")
        },
        "hex": "sha2(string(id), 512)",
        "base64": "base64(unhex(sha2(string(id), 512)))",
        "size": _draw("size", 44),
        "operator": _choose_literal(
            "operator", " = ", "=", ": ", ' = "', "='", '": "', " ", " is "
        ),
        "bare_operator": _choose_literal("operator", " = ", "=", ": ", " ", " is "),
        "quoting_operator": _choose_literal("operator", ' = "', "='", '": "', ": '"),
        "password_word": _choose_literal(
            "label", "password", "DB_PASSWORD", "passwd", "pwd"
        ),
        "link": _choose_literal("link", "of", "was", "and", "see:", "it."),
    },
    {
        "random": "left(translate(base64, '+/', 'xY'), 20 + size)",
        "encoded": f"left(base64, 22 + size) || {_choose_literal('padding', '', '=', '==')}",
        "digest": f"left({_choose_expression('case', 'hex', 'hex', 'upper(hex)')}, {_choose_expression('bits', '24', '32', '40', '64')})",
        "uuid": "regexp_replace(left(hex, 32), '(.{8})(.{4})(.{4})(.{4})', '$1-$2-$3-$4-')",
        "number": "left(translate(hex, 'abcdef', '135790'), 16 + size % 6)",
        "location": "concat_ws('/', '', first, second, string(2000 + size), third)",
        "name": f"""concat_ws({_choose_literal("joint", "", "_", "-", ".")}, first, initcap(second), initcap(third),
            {_choose_literal("ending", "", "2", "V1", "Utf8", "2024")})""",
        "letters": "left(translate(hex, '0123456789', 'ghilmnorst'), 2 + size % 7)",
        "constant": _choose_literal(
            "constant",
            "true",
            "false",
            "None",
            "null",
            "0",
            "1",
            "42",
            "{",
            "str",
            "***",
        ),
        "word": "first || second || 'ed'",
        "phrase": f"""concat_ws({_choose_literal("gap", "", " ", " ")}, first, second,
            {_choose_expression("more", "NULL", "third")}, {_choose_expression("last", "NULL", "next", "string(size)")})""",
        "key_kind": _choose_literal(
            "key_kind",
            "PRIVATE KEY",
            "RSA PRIVATE KEY",
            "EC PRIVATE KEY",
            "OPENSSH PRIVATE KEY",
        ),
        "filler": f"repeat({_choose_literal('filler', 'x', 'X', '0', '*')}, 8 + size)",
        "hint": f"replace({_choose_literal('hint', 'your_@_key_here', '${@_TOKEN}', '<@-secret>')}, '@', first)",
        "prose": "concat_ws(' ', next, near, link, '')",
        "settings_file": _choose_literal(
            "file", ".env", "config/production.yaml", "deploy/settings.py"
        ),
        "other_file": _choose_literal(
            "file",
            "",
            "web",
            "src/main.py",
            "docs/guide.md",
            "tests/a.json",
            "package-lock.json",
        ),
    },
    {
        "key_id": f"{_choose_literal('issuer', 'AKIA', 'ASIA')} || upper(left(random, 16))",
        "issued": f"{_choose_literal('issuer', 'AIza', 'eyJ', 'ghp_', 'glpat-', 'npm_', 'sk_live_', 'sk-', 'xoxb-')} || random",
        "web_token": "concat_ws('.', 'eyJ' || random, 'eyJ' || reverse(random), right(random, 20) || left(random, 23))",
        "private_key": """concat('-----BEGIN ', key_kind, '-----', repeat(chr(10) || left(base64, 64), 1 + size % 20),
            chr(10), '-----END ', key_kind, '-----')""",
        "password": f"""{_choose_expression("stem", "left(random, 6 + size % 10)", "initcap(first) || second")}
            || {_choose_literal("mark", "!", "#", "$", "@", "")} || string({_draw("digits", 3000)})""",
        "short": f"""{_choose_expression("stem", "first", "letters", "initcap(letters)", "left(random, 3 + size % 4)")}
            || string({_choose_expression("digits", _draw("digit", 10), _draw("number", 1000))})""",
        "url": f"prose || {_choose_literal('scheme', 'postgres', 'https', 'redis', 'amqp')} || '://' || third || ':'",
        "credential": f"prose || {_choose_literal('label', 'api_key', 'SECRET', 'token', 'auth', 'Bearer')} || operator",
        "login": "prose || password_word || operator",
        "bare_login": "prose || password_word || bare_operator",
        "quoted_login": "prose || password_word || quoting_operator",
        "harmless": f"prose || {_choose_literal('label', 'commit', 'sha256', 'checksum', 'etag', 'request_id')} || operator",
        "after": f"concat({_choose_literal('closing', '', '"', ',', '.')}, ' ', next)",
    },
]

# One template per finding type: the candidate columns for its value, preceding text and path, followed by its label.
_ANY_FILE = "settings_file other_file other_file"
_FINDING_TEMPLATES = [
    ("digest", "credential", _ANY_FILE, True),
    ("random encoded uuid", "credential", _ANY_FILE, True),
    ("random encoded", "prose", "settings_file", True),
    ("key_id issued issued", "prose credential", _ANY_FILE, True),
    ("web_token private_key", "prose credential", _ANY_FILE, True),
    ("first word phrase phrase letters", "login", _ANY_FILE, True),
    ("name phrase random encoded password", "quoted_login", _ANY_FILE, True),
    ("password", "login", _ANY_FILE, True),
    ("short", "login", _ANY_FILE, True),
    ("password short letters word random digest", "url", _ANY_FILE, True),
    ("first letters word", "credential", _ANY_FILE, False),
    ("filler hint", "url", _ANY_FILE, False),
    ("digest digest uuid number", "prose harmless", _ANY_FILE, False),
    ("random encoded", "prose harmless", "other_file", False),
    ("name name location", "prose credential bare_login", _ANY_FILE, False),
    ("filler hint constant", "credential login", _ANY_FILE, False),
]


def generate_starter_findings(spark: SparkSession, num_rows: int = 9000) -> DataFrame:
    """Generate ``num_rows`` deterministic rows of ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""
    components_df = checkpoint(
        reduce(with_sql, _COLUMN_STAGES, spark.range(num_rows, numPartitions=4))
    )
    value_choices, before_choices, path_choices, labels = zip(
        *_FINDING_TEMPLATES, strict=True
    )
    column_exprs = {
        name: _choose_expression(
            "kind",
            *(
                _choose_expression(name, *choices.split())
                for choices in template_choices
            ),
        )
        for name, template_choices in (
            ("value", value_choices),
            ("before", before_choices),
            ("path", path_choices),
        )
    }
    findings_df = with_sql(
        components_df,
        column_exprs | {"is_secret": _choose_expression("kind", *map(str, labels))},
    )
    after_expr = "IF(contains(before, '://'), '@' || next, after) AS after"
    return findings_df.selectExpr("value", "before", after_expr, "path", "is_secret")
