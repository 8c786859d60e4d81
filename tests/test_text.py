import sys
import unicodedata

from pyspark.sql.functions import lit

from streamtally.functions import text
from tests.brute_force import basics
from tests.frames import evaluate_column_function

# All assigned characters that have a case mapping or are below U+3100.
CHARACTERS = [
    char
    for char in map(chr, range(sys.maxunicode + 1))
    if unicodedata.category(char) != "Cn"
    and (
        char < "\u3100" or len({char, char.upper(), char.lower(), char.casefold()}) > 1
    )
]


def test_strip_removes_exactly_unicode_whitespace(spark):
    stripped = evaluate_column_function(
        spark, text.strip, [f"{char}a b{char}" for char in CHARACTERS]
    )
    removed = {char for char, result in zip(CHARACTERS, stripped) if result == "a b"}
    assert removed == set(basics.WHITESPACE)


def test_match_keys_group_characters_like_case_folding(spark):
    match_keys = dict(
        zip(
            CHARACTERS,
            evaluate_column_function(spark, text.normalize_match_key, CHARACTERS),
        )
    )
    by_key, by_casefold = (
        basics.group_by(CHARACTERS, key_fn)
        for key_fn in (match_keys.get, basics.folded)
    )
    assert sorted(by_key.values()) == sorted(by_casefold.values())


def test_normalize_label_capitalizes_only_first_character(spark):
    texts = [
        " red FOX ",
        "ßeta",
        "ǆem",
        "ΟΔΟΣ",
        "éCLAIR au",
        "ﬁn",
        "3RD",
        "🦊A",
        "\t",
        None,
    ]
    expected = [
        "Red fox",
        "Sseta",
        "ǅem",
        "Οδος",
        "Éclair au",
        "Fin",
        "3rd",
        "🦊a",
        "",
        "",
    ]
    assert evaluate_column_function(spark, text.normalize_label, texts) == expected


def test_normalize_label_matches_python_for_every_first_character(spark):
    texts = [f"{char}Xy{char}" for char in CHARACTERS]
    pairs = zip(texts, evaluate_column_function(spark, text.normalize_label, texts))
    # Spark may produce uppercase characters that are newer than Python's Unicode tables.
    comparable_pairs = [
        pair for pair in pairs if unicodedata.category(pair[1][0]) != "Cn"
    ]
    assert [
        pair for pair in comparable_pairs if pair[1] != basics.normalize_label(pair[0])
    ] == []


def test_only_truthy_tokens_parse_as_true(spark):
    truthy = ["True", "1", "t", " YES ", "y"]
    falsy = ["False", "0", "no", "2", "1.0", "", None]
    assert (
        evaluate_column_function(spark, text.parse_bool_token, truthy + falsy)
        == [True] * 5 + [False] * 7
    )


def test_is_blank_matches_only_null_empty_or_whitespace(spark):
    texts = [None, "", " \t\u3000", " . ", "\u200b"]
    assert evaluate_column_function(spark, text.is_blank, texts) == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_redaction_replaces_username_before_paths(spark):
    # The username and paths are synthetic test data.
    def redact(message):
        account_literals = map(lit, ["kim", "/home/kim", "/srv/app"])
        return text.redact_local_details(message, *account_literals)

    messages = ["/srv/app/data", "/home/kim/x", "skim", "a\\b", None]
    expected = ["PROJECT_ROOT/data", "/home/USER/x", "sUSER", "a/b", None]
    assert evaluate_column_function(spark, redact, messages) == expected


def test_padding_counts_code_points_and_never_truncates(spark):
    padded = evaluate_column_function(
        spark, lambda value: text.pad_right(value, 3), ["🦊", "long", ""]
    )
    assert padded == ["🦊  ", "long", "   "]
