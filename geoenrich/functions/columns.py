"""Column expressions used across the jobs. All are native Spark expressions (no Python UDFs)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoenrich import config


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_prefix(ts: Column | str) -> Column:
    """Date read from the first 10 characters as ``yyyy-MM-dd``; null when they are not a date.

    No time-zone conversion: ``2024-04-10 23:30:00+00`` is 10 April.
    """
    return F.try_to_date(F.substring(_col(ts), 1, 10), "yyyy-MM-dd")


def lenient_date(text: Column | str) -> Column:
    """Date written ``yyyy-M-d`` with one- or two-digit month and day; null for any other text."""
    return F.try_to_date(_col(text), "yyyy-M-d")


def calendar_year(date: Column | str) -> Column:
    return F.year(_col(date)).cast("int")


def iso_week(date: Column | str) -> Column:
    """ISO week number; 2023-01-01 is week 52 (of ISO year 2022)."""
    return F.weekofyear(_col(date)).cast("int")


def week_bucket(date: Column | str, first_day: str = "sunday") -> Column:
    """Monday that names the date's week.

    With ``first_day="sunday"`` weeks run Sunday to Saturday and a Sunday belongs to the Monday
    after it; with ``"monday"`` weeks are ISO weeks.
    """
    d = _col(date)
    if first_day == "sunday":
        return F.trunc(F.date_add(d, 1), "week")
    if first_day == "monday":
        return F.trunc(d, "week")
    raise ValueError(f"first_day must be 'sunday' or 'monday', not {first_day!r}")


def month_start(date: Column | str) -> Column:
    return F.trunc(_col(date), "month")


def lookback_bounds(date: Column | str, days: int = config.LOOKBACK_DAYS) -> tuple[Column, Column]:
    """Inclusive bounds ``[date - days, date]`` of the trailing window."""
    d = _col(date)
    return F.date_sub(d, days), d


def strip_braces(text: Column | str) -> Column:
    """Remove every ``{`` and ``}``, wherever it is."""
    return F.translate(_col(text), "{}", "")


def split_labels(text: Column | str) -> Column:
    """``{a,b}`` label text to an array; no trimming, order and repeats kept."""
    return F.split(strip_braces(text), ",")


def labels_literal(labels: Iterable[str] = config.ALLOWED_LABELS) -> Column:
    return F.array(*[F.lit(x) for x in labels])


def all_labels_allowed(labels: Column | str, vocabulary: Iterable[str] = config.ALLOWED_LABELS) -> Column:
    """True when every item of the label array is in the vocabulary (matched exactly)."""
    return F.size(F.array_except(_col(labels), labels_literal(vocabulary))) == 0


# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_number(text: Column) -> Column:
    """Text to double, allowing surrounding spaces; null unless the text is a plain decimal number.

    Words such as ``NaN`` or ``Infinity`` and type suffixes such as ``1.5d`` are not numbers here.
    Negative zero becomes zero, so equal values compare equal in every grouping and state key.
    """
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double") + F.lit(0.0))


def coordinate_item(coords: Column | str, index: int) -> Column:
    """Item ``index`` of ``"lon,lat"`` text as a double; null when missing or not a number."""
    return to_number(F.get(F.split(_col(coords), ","), index))


def snap_to_grid(coord: Column | str, precision: int = config.GRID_PRECISION) -> Column:
    """Grid coordinate: half-up rounding of the value's shortest decimal form (13.745 -> 13.75).

    NaN becomes null so that it never joins; -0.0 becomes 0.0.
    """
    c = _col(coord).cast("double")
    r = F.round(c, precision)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(r + F.lit(0.0))


def decimal_text(x: Column | str) -> Column:
    """Shortest decimal text of a double (13.7, 100.53, 0.0)."""
    return _col(x).cast("string")


def exact_decimal(x: Column | str) -> Column:
    """A double as an exact decimal of its shortest decimal form, so that sums do not depend on order."""
    return _col(x).cast("decimal(38,12)")


def rounded_mean(total: Column, count: Column, scale: int = config.FEATURE_SCALE) -> Column:
    """Half-up rounded ``total / count`` of an exact decimal total, as a double; null when count is 0."""
    mean = total / count.cast("decimal(20,0)")
    return F.when(count > 0, F.round(mean, scale).cast("double"))


def half_up(x: Column | str, scale: int = config.FEATURE_SCALE) -> Column:
    """Half-up rounding of a double's shortest decimal form."""
    return F.round(_col(x), scale) + F.lit(0.0)


def month_number(abbreviation: Column | str) -> Column:
    """Case-insensitive English month abbreviation (``Jan``..``Dec``) to 1..12; null otherwise."""
    months = F.create_map(*[v for i, m in enumerate(config.MONTH_ABBREVIATIONS)
                            for v in (F.lit(m.lower()), F.lit(i + 1))])
    return F.try_element_at(months, F.lower(_col(abbreviation)))


def month_day_date(year: Column | str, text: Column | str) -> Column:
    """Date from a page year and ``"Apr 13"`` text: month before the first space, day number after it.

    Null when the month is unknown, there is no space, the day is not a number, or the date is invalid.
    """
    t = _col(text)
    pos = F.instr(t, " ")
    month = month_number(F.when(pos > 0, F.substring(t, F.lit(1), pos - 1)))
    day_text = F.when(pos > 0, F.substring(t, pos + 1, F.lit(1 << 20)))
    day = F.when(day_text.rlike("^[0-9]{1,2}$"), day_text.cast("int"))
    ymd = F.format_string("%04d-%02d-%02d", _col(year), month, day)
    return F.when(month.isNotNull() & day.isNotNull(), F.try_to_date(ymd, "yyyy-MM-dd"))


def series_key(metric: str, lat: Column | str, lon: Column | str, date: Column | str, date_format: str) -> Column:
    """Cache key ``metric:LAT:LON:DATE`` with coordinates in shortest decimal form."""
    return F.concat_ws(":", F.lit(metric), decimal_text(lat), decimal_text(lon),
                       F.date_format(_col(date), date_format))


def pm25_key(lat: Column | str, lon: Column | str, date: Column | str) -> Column:
    return series_key("pm25", lat, lon, date, "yyyy-MM-dd")


def rain_key(lat: Column | str, lon: Column | str, date: Column | str) -> Column:
    return series_key("rain", lat, lon, date, "yyyyMMdd")


def encode_cell(lat: Column | str, lon: Column | str) -> Column:
    """Cell to the UTF-8 JSON message ``{"lat": .., "lon": ..}`` as binary."""
    return F.encode(F.to_json(F.struct(_col(lat).alias("lat"), _col(lon).alias("lon"))), "UTF-8")


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def presence_flag(c: Column | str) -> Column:
    """True when an outer join matched (the column is non-null), otherwise false; never null."""
    return _col(c).isNotNull()


def parse_temporal(c: Column | str, fmt: str | None = None) -> Column:
    """A date from ISO ``yyyy-MM-dd``, compact ``yyyyMMdd``, ISO hour ``yyyy-MM-ddTHH:mm`` or a timestamp.

    With ``fmt`` only that pattern is tried; otherwise the forms are tried in that order. Text that
    fits none gives null.
    """
    x = _col(c)
    if fmt is not None:
        return F.try_to_date(x, fmt)
    text = x.cast("string")
    return F.coalesce(
        F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd")),
        F.when(text.rlike(r"^\d{8}$"), F.try_to_date(text, "yyyyMMdd")),
        F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"), F.to_date(text.try_cast("timestamp_ntz"))),
        F.to_date(text.try_cast("timestamp_ntz")),
    )


def parse_coords(coords: Column | str) -> tuple[Column, Column]:
    """``"lon,lat"`` text to ``(lat, long)`` doubles: item 1 and item 0; null when missing or not a number."""
    return coordinate_item(coords, 1), coordinate_item(coords, 0)


def grid_key(rounded: Column | str) -> Column:
    """Integer key of a grid coordinate (13.82 -> 138200000), for joins and shuffles.

    Seven decimals keep the cells of any grid down to about a centimetre apart.

    Joining on integers avoids Spark's normalisation of floating-point join keys, which would
    otherwise stop an aggregate's partitioning from being reused by the join that follows it.
    """
    return F.round(_col(rounded) * F.lit(10 ** 7)).try_cast("long")


def parse_label_list(text: Column | str) -> Column:
    """``[a, b]`` text written for an array of labels back to the array (``[]`` gives an empty array).

    Labels must not themselves hold ``", "``, which holds for the label vocabulary.
    """
    t = _col(text)
    inner = F.regexp_replace(t, r"^\[|\]$", "")
    return F.when(t.isNull(), F.lit(None)).when(inner == "", F.array().cast("array<string>")) \
        .otherwise(F.split(inner, ", "))


def json_object(text: Column) -> Column:
    """A text that is one complete JSON object, as a variant; null for any other text.

    The parser stops after the first complete value. The text is therefore parsed as the first item of an array
    whose second item is the text's own hash: anything after the object keeps the hash out of second place.
    """
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = text.rlike(r"^[ \t\r\n]*\{") & (F.try_variant_get(pair, "$[1]", "long") == mark)
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def json_number(value: Column) -> Column:
    """A JSON value as a double if it is written as a number; null for text, nested values and null."""
    kind = F.schema_of_variant(value)
    return F.when(kind.rlike("^(BIGINT|DOUBLE|DECIMAL)"), F.try_variant_get(value, "$", "double"))


def json_numbers(values: Column) -> Column:
    """A JSON array as doubles: items that are not numbers become null. Null unless it is an array.

    Only arrays that mix numbers with other values are looked at item by item.
    """
    numbers = F.schema_of_variant(values).rlike("^ARRAY<(BIGINT|DOUBLE|DECIMAL|VOID)")
    return F.when(numbers, F.try_variant_get(values, "$", "array<double>")).otherwise(
        F.transform(F.try_variant_get(values, "$", "array<variant>"), json_number))
