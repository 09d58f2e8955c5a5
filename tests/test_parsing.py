import pytest

from stayline import rules
from stayline.functions.measures import bin_index, clamp
from stayline.functions.parsing import (
    is_one_of,
    lookup,
    parse_age,
    parse_as,
    parse_number,
)
from tests.records import INFINITY, make_dataframe


def evaluate(spark, expression, inputs, dtype="string"):
    return dict(
        make_dataframe(spark, {"x": dtype}, zip(inputs))
        .select("x", expression)
        .collect()
    )


def test_parse_number_accepts_decimals_and_infinity(spark):
    expected = {
        " 7.4 ": 7.4,
        "1e3": 1000,
        "+5": 5,
        ".5": 0.5,
        "5.": 5,
        "\t-2E-1\r\n": -0.2,
    }
    expected |= {
        "inf": INFINITY,
        "-Infinity": -INFINITY,
        " +INF ": INFINITY,
        "1e999": INFINITY,
    }
    assert evaluate(spark, parse_number("x"), expected) == expected


def test_parse_number_returns_null_for_invalid_text(spark):
    # Synthetic malformed values.
    invalid_values = [
        "",
        ".",
        "abc",
        "<5",
        "120/80",
        "1,000",
        "1_000",
        "98.6F",
        "1d",
        "0x1p3",
        "nan",
        "1e",
        None,
    ]
    invalid_values += ["７", "7\u00a0", "7\u2028", "7\x00", "ınf", "9" * 100_000 + "x"]
    assert evaluate(spark, parse_number("x"), invalid_values) == dict.fromkeys(
        invalid_values
    )


def test_parse_number_preserves_doubles_and_converts_nan_to_null(spark):
    parsed = evaluate(
        spark, parse_number("x"), [0.1, 1e-7, -INFINITY, float("nan")], "double"
    )
    assert list(parsed.values()) == [0.1, 1e-7, -INFINITY, None]


@pytest.mark.parametrize(("kind", "large"), [("int", None), ("bigint", 3_000_000_000)])
def test_parse_as_accepts_only_well_formed_integers_in_range(spark, kind, large):
    expected = {"+7": 7, "-007": -7, "3000000000": large, "9" * 20: None}
    expected |= dict.fromkeys([" 7", "7\n", "7.0", "12:30", ""])
    assert evaluate(spark, parse_as("x", kind), expected) == expected


def test_only_exact_missing_tokens_are_null(spark):
    expected = {
        **dict.fromkeys(rules.MISSING_TOKENS),
        " NA": " NA",
        "na": "na",
        " ": " ",
    }
    assert evaluate(spark, parse_as("x", "string"), expected) == expected


def test_parse_age(spark):
    expected = {"> 89": 90, "45": 45, " 54": 54, "17.9": 17, "5e1": 50}
    expected |= dict.fromkeys([None, "", ">89", " > 89", "81 y", "inf", "1e30"], -1)
    assert evaluate(spark, parse_age("x"), expected) == expected


def test_bins_truncate_toward_zero(spark):
    expected = {-61: -1, -60: -1, -59: 0, 59: 0, 60: 1, 119: 1, None: None}
    assert evaluate(spark, bin_index("x", 60), expected, "bigint") == expected


def test_clamp_preserves_nulls(spark):
    expected = {6.0: 6.3, 7.4: 7.4, 11.0: 10, INFINITY: 10, None: None}
    assert evaluate(spark, clamp("x", 6.3, 10), expected, "double") == expected


def test_constants_with_special_characters_match_literally(spark):
    literals = [
        "it's",
        "back\\slash",
        "${spark.master}",
        "{0}",
        "`",
        "two\nlines",
        "µg",
    ]
    codes = {literal: code for code, literal in enumerate(literals)}
    assert evaluate(spark, lookup("x", codes), [*literals, None]) == {
        **codes,
        None: None,
    }
    assert evaluate(spark, is_one_of("x", literals), ["it's", None]) == {
        "it's": True,
        None: False,
    }
    assert evaluate(spark, is_one_of("x", []), ["it's"]) == {"it's": False}
