"""Tag and token extraction rules, checked on hand-written texts."""

import pytest

from tagwave.functions.normalize import normalize_tag, normalized_tag
from tagwave.functions.text import hashtag_array, hashtag_count, token_array

TAG_CASES = [
    ("#a #a", ["#a", "#a"]),
    ("#A #a", ["#A", "#a"]),
    ("#a, #a!", ["#a,", "#a!"]),
    ("#", ["#"]),
    ("##a #a#b", ["##a", "#a#b"]),
    ("a#b (#c)", []),
    ("  #a\t#b\n#c ", ["#a", "#b", "#c"]),
    ("#a\x0b#b", ["#a", "#b"]),
    ("#a\x0c#b\r\n#c", ["#a", "#b", "#c"]),
    ("#a #b", ["#a #b"]),
    ("#東京　#b", ["#東京　#b"]),
    ("＃a", []),
    ("😀#x #😀y", ["#😀y"]),
    ("RT @h: #cut…", ["#cut…"]),
    ("", []),
]


def _eval(spark, texts, expr):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_hashtags_follow_ascii_whitespace_rule(spark):
    got = _eval(spark, [t for t, _ in TAG_CASES], hashtag_array("text"))
    assert got == [tags for _, tags in TAG_CASES]


def test_null_text_has_no_tags(spark):
    assert _eval(spark, [None], hashtag_count("text")) == [0]
    assert _eval(spark, [None], hashtag_array("text")) == [None]


def test_tokens_drop_empty_and_keep_unicode_spaces(spark):
    texts = ["  a\tb\n\nc ", "x y z", "", "\x0b"]
    assert _eval(spark, texts, token_array("text")) == [["a", "b", "c"], ["x y", "z"], [], []]


@pytest.mark.parametrize("tag,norm", [
    ("#A", "#a"), ("#a!", "#a"), ("#a…", "#a"), ("#a#", "#a#"), ("#a#,", "#a#"),
    ("#Café", "#café"), ("#Café", "#café"), ("#ＡＢ", "#ab"), ("#!", "#"), ("#", "#"),
    ("#a.b.", "#a.b"),
])
def test_normal_form(tag, norm):
    assert normalize_tag(tag) == norm


def test_normal_form_udf_matches_python(spark):
    tags = [t for t, _ in TAG_CASES if t] + ["#Café!", None]
    got = _eval(spark, tags, normalized_tag("text"))
    assert got == [normalize_tag(t) for t in tags]
