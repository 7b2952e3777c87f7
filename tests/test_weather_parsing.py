"""Fixed-width parsing: the documented sample record, malformed input, session independence."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldbook.functions.fixed_width import Field, parse_fixed_width
from fieldbook.plans import weather as W

# A raw record in the documented layout, and the values it decodes to.
SAMPLE = (
    "0088999999949101950123114005+42550-092400SAO  +026599999V02015859008850609649N012800599"
    "-00504-00785999999EQDN01 00000JPWTH"
)

SAMPLE_VALUES = {
    "WeatherStation": "999999",
    "WBAN": "94910",
    "ObservationDate": dt.date(1950, 12, 31),
    "ObservationHour": 1400,
    "Latitude": 42.55,
    "Longitude": -92.4,
    "Elevation": 265,
    "WindDirection": 158,
    "WDQualityCode": 5,
    "SkyCeilingHeight": 6096,
    "SCQualityCode": 4,
    "VisibilityDistance": 12800,
    "VDQualityCode": 9,
    "AirTemperature": -5.0,
    "ATQualityCode": 4,
    "DewPoint": -78.0,
    "DPQualityCode": 5,
    "AtmosphericPressure": 9999.9,
    "APQualityCode": 9,
}


def lines(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "value string")


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("zone", ["UTC", "America/Chicago"])
def test_sample_record(spark, ansi, zone):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = W.typed(lines(spark, SAMPLE)).first().asDict()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row == SAMPLE_VALUES


def test_schema_is_the_typed_schema(spark):
    assert W.typed(lines(spark, SAMPLE)).schema == W.WEATHER_TYPED


def test_malformed_fields_become_null(spark):
    # made-up corruptions of the sample record: cut short, impossible dates, letters in numbers
    short = SAMPLE[:90]
    bad_date = SAMPLE[:15] + "20010230" + SAMPLE[23:]
    letters = SAMPLE[:15] + "1975O412" + SAMPLE[23:]
    bad_temp = SAMPLE[:87] + "+00A5" + SAMPLE[92:]
    spaced = SAMPLE[:23] + " 140" + SAMPLE[27:]
    rows = W.typed(lines(spark, short, bad_date, letters, bad_temp, spaced, "", "   ")).collect()
    assert len(rows) == 5
    assert rows[0]["VisibilityDistance"] == 12800 and rows[0]["AirTemperature"] is None
    assert rows[0]["APQualityCode"] is None
    assert rows[1]["ObservationDate"] is None and rows[2]["ObservationDate"] is None
    assert rows[3]["AirTemperature"] is None and rows[3]["DewPoint"] == -78.0
    assert rows[4]["ObservationHour"] is None


def test_commas_and_tail_are_ignored(spark):
    row = W.typed(lines(spark, SAMPLE + ",remarks, with, commas" + "x" * 2000)).first().asDict()
    assert row == SAMPLE_VALUES


def test_quarantine_reasons(spark):
    # made-up corruptions of the sample record, one per quarantine reason
    bad_date = SAMPLE[:15] + "19500231" + SAMPLE[23:]
    bad_number = SAMPLE[:60] + "1A8" + SAMPLE[63:]
    letter_code = SAMPLE[:92] + "A" + SAMPLE[93:]
    got = W.classify_lines(lines(spark, SAMPLE[:104], bad_date, bad_number, letter_code, SAMPLE, " ")).collect()
    assert [r["reason"] for r in got] == ["short", "bad_date", "bad_number", None, None]


def test_quality_profile_counts_each_line_once_per_field(spark):
    profile = {(r["field"], r["code"]): r["lines"] for r in W.quality_profile(lines(spark, SAMPLE, SAMPLE, SAMPLE[:70])).collect()}
    assert profile[("WindDirection", "5")] == 3
    assert profile[("AirTemperature", "4")] == 2
    assert profile[("AirTemperature", None)] == 1
    assert sum(profile.values()) == 18


def test_null_sentinels_keep_negative_readings(spark):
    # made-up reading of -999.9 degrees
    cold = SAMPLE[:87] + "-9999" + SAMPLE[92:]
    rows = W.null_sentinels(W.typed(lines(spark, SAMPLE, cold))).collect()
    assert rows[0]["AtmosphericPressure"] is None and rows[0]["WeatherStation"] == "999999"
    assert rows[1]["AirTemperature"] == -999.9


def test_layout_parser_generic(spark):
    layout = [Field("a", 1, 3, "text"), Field("n", 4, 3, "int"), Field("x", 7, 4, "double", scale=100)]
    got = parse_fixed_width(lines(spark, "abc-12+150", "xy"), layout).collect()
    assert tuple(got[0]) == ("abc", -12, 1.5)
    assert tuple(got[1]) == (None, None, None)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=130), min_size=1, max_size=40))
def test_arbitrary_text_never_fails(spark, texts):
    W.typed(lines(spark, *texts)).collect()


@settings(max_examples=8, deadline=None)
@given(
    st.integers(0, 999999),
    st.dates(dt.date(1901, 1, 1), dt.date(2099, 12, 31)),
    st.integers(-9999, 9999),
    st.integers(0, 99999),
)
def test_format_then_parse_is_identity(spark, station, day, tenths, pressure):
    line = (
        "0000"
        + f"{station:06d}"
        + "12345"
        + day.strftime("%Y%m%d")
        + "1200"
        + "4"
        + "+12345"
        + "-123456"
        + "FM-12"
        + "+0100"
        + "X" * 9
        + "090"
        + "1"
        + "N00050"
        + "00500"
        + "1"
        + "N9"
        + "002000"
        + "1"
        + "N"
        + "9"
        + (f"{'-' if tenths < 0 else '+'}{abs(tenths):04d}")
        + "1"
        + "+0050"
        + "1"
        + f"{pressure:05d}"
        + "1"
    )
    row = W.typed(lines(spark, line)).first()
    assert row["WeatherStation"] == f"{station:06d}"
    assert row["ObservationDate"] == day
    assert row["AirTemperature"] == pytest.approx(tenths / 10)
    assert row["AtmosphericPressure"] == pytest.approx(pressure / 10)
