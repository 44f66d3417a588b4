"""Format-preserving pseudonymisation of PII, using built-in Spark functions and no shuffle.

Each value is matched by regex, validated, and mapped to a valid value of the same format by a keyed permutation. The
mapping is deterministic across documents and runs, is collision-free, and needs no lookup table.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemewatch.functions.periods import MONTHS
from schemewatch.llm.documents import text_or_empty, with_derived_columns
from schemewatch.llm.expressions import (
    bind_once,
    extract_matches,
    prefix_scan,
    replace_matches,
)
from schemewatch.llm.feistel import Feistel

# Replacement preserves a character's alphabet and case. Characters outside these alphabets are left unchanged.
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
    "αβγδεζηθικλμνξοπρστυφχψω",
)
_MONTH = f"(?:{'|'.join([*MONTHS, *(month[:3] for month in MONTHS)])})"
# In order of precedence.
_DATE_LAYOUTS = (
    *(
        "yyyy-MM-dd",
        "dd/MM/yyyy",
        "d/M/yyyy",
        "dd.MM.yyyy",
        "d.M.yyyy",
        "MM/dd/yyyy",
        "M/d/yyyy",
    ),
    *("d MMMM yyyy", "MMMM d, yyyy", "d MMM yyyy", "MMM d, yyyy"),
)
# The years 1800 to 2199 span one Gregorian cycle of 146,097 = 189 * 773 days.
_YEAR = r"(?:18|19|20|21)\d\d"
_FIRST_DAY = "1800-01-01"
_DAY_RADICES = [189, 773]
# Cycle walking over dates stops at each step with probability >= 0.39, so this limit is never reached in practice.
_MAX_CYCLE_WALK_STEPS = 128
# A value must not be adjacent to a digit or a letter of a space-delimited script, but a time suffix may follow it.
_WORD_CHARACTERS = r"\p{Ll}\p{Lu}\p{N}"
_BEFORE_VALUE = f"(?<![{_WORD_CHARACTERS}])"
_AFTER_VALUE = rf"(?:(?![{_WORD_CHARACTERS}])|(?=T\d\d:))"
_EMAIL = (
    r"[{0}][{0}._%+-]{{0,63}}+@[{0}.-]{{1,250}}\.[\p{{Ll}}\p{{Lu}}]{{2,63}}".format(
        _WORD_CHARACTERS
    )
)
# Country calling codes, keyed by the maximum length of the national number.
_CALLING_CODES = {
    8: "45|47|65",
    9: "27|31|32|33|34|36|40|41|46|48|51|56|61|66",
    10: "1|7|20|30|39|44|52|57|63|81|82|90|91|92",
    11: "55|86",
}
_PHONE = "|".join(
    [
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        *(
            rf"\+(?:{codes})(?:[ .-]?\d){{{digits - 1},{digits}}}"
            for digits, codes in _CALLING_CODES.items()
        ),
        r"\+[1-9](?:[ .-]?\d){7,14}",
    ]
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"


def _rewrite_numbers(
    value: Column, pattern: str, transform: Callable[[Column], Column]
) -> Column:
    """Rewrite the numbers in `value` by applying `transform` to them as an array. Return null if it returns null."""

    def substitute(numbers: Column) -> Column:
        return F.when(
            numbers.isNotNull(),
            replace_matches(value, pattern, numbers.cast("array<string>")),
        )

    return bind_once(
        bind_once(extract_matches(value, pattern).cast("array<int>"), transform),
        substitute,
    )


def _permute_digits(
    digits: Column, prefix_len: Column | int, cipher: Feistel, domain: str
) -> Column:
    suffix_len = F.size(digits) - prefix_len
    permuted = cipher.permute(
        F.slice(digits, prefix_len + 1, suffix_len),
        F.array_repeat(F.lit(10), suffix_len),
        domain,
    )
    return F.concat(F.slice(digits, 1, prefix_len), permuted)


def _permute_characters(value: Column, cipher: Feistel, domain: str) -> Column:
    supported_chars = "".join(_ALPHABETS)
    pattern = f"[{supported_chars}{supported_chars.upper()}]"

    def with_alphabet(character: Column) -> Column:
        alphabet = F.filter(
            F.lit(list(_ALPHABETS)),
            lambda letters: letters.contains(F.lower(character)),
        )[0]
        return F.struct(character.alias("character"), alphabet.alias("alphabet"))

    def replace_char(char: Column, index: Column) -> Column:
        new_char = F.substr(char["alphabet"], index + 1, F.lit(1))
        return F.when(
            char["character"] == F.lower(char["character"]), new_char
        ).otherwise(F.upper(new_char))

    def permute(characters: Column) -> Column:
        indices = F.transform(
            characters,
            lambda char: F.position(F.lower(char["character"]), char["alphabet"]) - 1,
        )
        radices = F.transform(characters, lambda char: F.length(char["alphabet"]))
        return F.zip_with(
            characters, cipher.permute(indices, radices, domain), replace_char
        )

    return replace_matches(
        value,
        pattern,
        bind_once(F.transform(extract_matches(value, pattern), with_alphabet), permute),
    )


def _append_luhn_digit(digits: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.reverse(digits),
        lambda digit, i: F.when(i % 2 == 0, doubled[digit]).otherwise(digit),
    )
    return F.array_append(
        digits, F.aggregate(terms, F.lit(0), lambda acc, term: F.pmod(acc - term, 10))
    )


def _pseudonymise_card(value: Column, cipher: Feistel) -> Column:
    """Pseudonymise a card number that passes the Luhn check, preserving the first digit (the card network)."""

    def permute(digits: Column) -> Column:
        payload = F.slice(digits, 1, F.size(digits) - 1)
        pseudonym = bind_once(
            _permute_digits(payload, 1, cipher, "card"), _append_luhn_digit
        )
        return F.when(_append_luhn_digit(payload) == digits, pseudonym)

    return _rewrite_numbers(value, r"\d", permute)


def _pseudonymise_iban(value: Column, cipher: Feistel) -> Column:
    """Pseudonymise an IBAN that passes the mod-97 check, preserving the country code."""
    country = F.left(value, F.lit(2))
    account = F.substr(value, F.lit(5))

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    def with_check_digits(bban: Column) -> Column:
        remainder = F.aggregate(
            extract_matches(F.concat(bban, country, F.lit("00")), r"\w"),
            F.lit(0),
            update_remainder,
        )
        return F.concat(country, F.format_string("%02d", 98 - remainder), bban)

    pseudonym = bind_once(
        _permute_characters(account, cipher, "iban"), with_check_digits
    )
    return F.when(with_check_digits(account) == value, pseudonym)


def _pseudonymise_ssn(value: Column, cipher: Feistel) -> Column:
    """Pseudonymise a valid SSN: area 001 to 899 excluding 666, with a non-zero group and serial."""

    def format_parts(indices: Column) -> Column:
        area = indices[0] + 1 + (indices[0] >= 665).cast("int")
        return F.split(
            F.format_string("%03d-%02d-%04d", area, indices[1] + 1, indices[2] + 1), "-"
        )

    def permute(parts: Column) -> Column:
        area, group, serial = parts[0], parts[1], parts[2]
        indices = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
        is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
        return F.when(
            is_valid,
            bind_once(
                cipher.permute(indices, F.lit([898, 99, 9999]), "ssn"), format_parts
            ),
        )

    return _rewrite_numbers(value, r"\d+", permute)


def _pseudonymise_phone(value: Column, cipher: Feistel) -> Column:
    """Pseudonymise a phone number, keeping the start of the country code so an optional +1 does not alter the mapping."""
    prefix_len = (
        F.when(value.startswith("+1"), 1).when(value.startswith("+"), 2).otherwise(0)
    )
    return _rewrite_numbers(
        value,
        r"\d",
        lambda digits: _permute_digits(digits, prefix_len, cipher, "phone"),
    )


def _pseudonymise_ip_address(value: Column, cipher: Feistel) -> Column:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""

    def permute(octets: Column) -> Column:
        def select_by_width(*choices: int) -> Column:
            return F.transform(
                octets,
                lambda octet: F.lit(list(choices))[F.length(octet.cast("string")) - 1],
            )

        minima = select_by_width(0, 10, 100)
        indices = cipher.permute(
            F.zip_with(octets, minima, lambda octet, low: octet - low),
            select_by_width(10, 90, 156),
            "ip",
        )
        return F.zip_with(indices, minima, lambda index, low: index + low)

    return _rewrite_numbers(value, r"\d+", permute)


def _pseudonymise_date(value: Column, cipher: Feistel) -> Column:
    """Pseudonymise a valid date, parsing day-first where possible. The mapping is the same for every date format.

    Day and month order is only unambiguous for days after the 12th. Cycle walking keeps the pseudonym on the same
    side of that threshold, so it is parsed in the same day/month order as the original.
    """
    epoch = F.lit(_FIRST_DAY).cast("date")
    radix = _DAY_RADICES[1]

    def cycle_walk(date: Column) -> Column:
        def step(current: Column, step_no: Column) -> Column:
            day_no = F.datediff(current, epoch)
            permuted = cipher.permute(
                F.array(F.floor(day_no / radix), day_no % radix),
                F.lit(_DAY_RADICES),
                "date",
            )
            next_date = bind_once(
                permuted,
                lambda digits: F.date_add(epoch, digits[0] * radix + digits[1]),
            )
            return F.when(
                (step_no > 0) & ((F.day(current) > 12) == (F.day(date) > 12)), current
            ).otherwise(next_date)

        return F.when(
            date.isNotNull(),
            F.aggregate(F.sequence(F.lit(0), F.lit(_MAX_CYCLE_WALK_STEPS)), date, step),
        )

    def permute(parsed_dates: Column) -> Column:
        def format_date(date: Column) -> Column:
            formats = enumerate(_DATE_LAYOUTS)
            return F.coalesce(
                *(
                    F.when(parsed_dates[i].isNotNull(), F.date_format(date, fmt))
                    for i, fmt in formats
                )
            )

        return bind_once(
            bind_once(F.get(F.array_compact(parsed_dates), 0), cycle_walk), format_date
        )

    return bind_once(
        F.array(*(F.try_to_date(value, fmt) for fmt in _DATE_LAYOUTS)), permute
    )


def _pseudonymise_email(value: Column, cipher: Feistel) -> Column:
    """Pseudonymise an email address, preserving punctuation and the top-level domain.

    Return null if the local part contains letters but none from a supported alphabet.
    """
    tld_pattern = r"\.[^.]+$"
    letters = "".join(_ALPHABETS[1:])
    without_tld = F.regexp_replace(value, tld_pattern, "")
    pseudonym = F.concat(
        _permute_characters(without_tld, cipher, "email"),
        F.regexp_extract(value, tld_pattern, 0),
    )
    return F.when(value.rlike(rf"(?iu)^(?:\P{{L}}*@|[^@]*[{letters}])"), pseudonym)


@dataclass(frozen=True)
class PiiFormat:
    """A PII type. `pseudonym` maps a value matching `pattern` to its replacement, or to null if it is invalid."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, Feistel], Column]


PII_FORMATS = (
    PiiFormat("email", _EMAIL, _pseudonymise_email),
    PiiFormat(
        "card",
        r"\d{16}|[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymise_card,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymise_iban,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    PiiFormat("phone", _PHONE, _pseudonymise_phone),
    PiiFormat(
        "ip_address",
        rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
        _pseudonymise_ip_address,
    ),
    PiiFormat(
        "date",
        rf"{_YEAR}-\d\d-\d\d|(?:\d\d?[./]\d\d?[./]|[1-3]?\d {_MONTH} |{_MONTH} [1-3]?\d, ){_YEAR}",
        _pseudonymise_date,
    ),
)


def _replacement_entry(pseudonym: Column, kind: str | None, length: Column) -> Column:
    return F.struct(
        pseudonym.alias("pseudonym"),
        F.lit(kind).cast("string").alias("kind"),
        length.alias("length"),
    )


def _empty_entry() -> Column:
    return _replacement_entry(F.lit(""), None, F.lit(0))


def _longest_valid_match(
    match: Column, cipher: Feistel, formats: tuple[PiiFormat, ...]
) -> Column:
    """Return the entry for the longest valid prefix of `match`, which may have captured a trailing word or number."""

    def build_entry(value: Column) -> Column:
        def try_format(fmt: PiiFormat) -> Column:
            pseudonym = F.when(
                value.rlike(f"^(?:{fmt.pattern})$"), fmt.pseudonym(value, cipher)
            )
            return bind_once(
                pseudonym,
                lambda x: F.when(
                    x.isNotNull(), _replacement_entry(x, fmt.kind, F.length(value))
                ),
            )

        return F.coalesce(*map(try_format, formats), _empty_entry())

    def try_prefix(acc: Column, n_groups: Column) -> Column:
        prefix = F.call_function("substring_index", match, F.lit(" "), n_groups)
        return F.when(acc["length"] > 0, acc).otherwise(bind_once(prefix, build_entry))

    return F.aggregate(
        F.sequence(F.size(F.split(match, " ")), F.lit(1)), _empty_entry(), try_prefix
    )


def _drop_overlapping_matches(entries: Column, starts: Column) -> Column:
    """Scan left to right, replacing each entry that starts inside an accepted match with an empty entry."""

    def make_state(last_end: Column, overlaps: Column) -> Column:
        return F.struct(last_end.alias("reach"), overlaps.alias("covered"))

    def update_state(acc: Column, i: Column) -> Column:
        return (
            F.when(entries[i]["length"] == 0, acc)
            .when(
                starts[i] < acc["reach"],
                make_state(acc["reach"], F.array_append(acc["covered"], i)),
            )
            .otherwise(make_state(starts[i] + entries[i]["length"], acc["covered"]))
        )

    def clear_overlaps(overlaps: Column) -> Column:
        return F.transform(
            entries,
            lambda entry, i: F.when(
                F.array_contains(overlaps, i), _empty_entry()
            ).otherwise(entry),
        )

    initial_state = make_state(F.lit(0), F.array().cast("array<int>"))
    return bind_once(
        F.aggregate(
            F.sequence(F.lit(0), F.size(entries) - 1), initial_state, update_state
        )["covered"],
        clear_overlaps,
    )


def _apply_replacements(segments: Column, entries: Column) -> Column:
    """Return the new `text` and replaced `kinds`, given text split at each candidate match and one entry per match."""

    def apply_at_offsets(starts: Column) -> Column:
        def build_result(replacements: Column) -> Column:
            def join_segments(max_ends: Column) -> Column:
                def rewrite_segment(value: Column, i: Column) -> Column:
                    return F.concat(
                        value["pseudonym"],
                        F.substr(segments[i + 1], max_ends[i] - starts[i] + 1),
                    )

                return F.concat_ws(
                    "", segments[0], F.transform(replacements, rewrite_segment)
                )

            ends = F.transform(
                replacements, lambda value, i: starts[i] + value["length"]
            )
            text = bind_once(prefix_scan(ends, F.greatest), join_segments)
            return F.struct(
                text.alias("text"), F.array_compact(replacements["kind"]).alias("kinds")
            )

        return bind_once(_drop_overlapping_matches(entries, starts), build_result)

    return bind_once(
        prefix_scan(F.transform(segments, lambda segment: F.length(segment))),
        apply_at_offsets,
    )


def _replace_values(
    docs: DataFrame, cipher: Feistel, formats: tuple[PiiFormat, ...]
) -> DataFrame:
    """Replace PII in `text`. Matching uses a lookahead so an invalid match cannot hide a value starting inside it."""
    pattern = f"{_BEFORE_VALUE}(?=((?:{'|'.join(fmt.pattern for fmt in formats)}){_AFTER_VALUE}))"
    # Prepend a space so that the split always yields a segment before the first match.
    padded = F.concat(F.lit(" "), text_or_empty())

    def rewrite_text(entries: Column) -> Column:
        rewritten = bind_once(
            F.split(padded, pattern),
            lambda segments: _apply_replacements(segments, entries),
        )
        return F.when(F.array_max(entries["length"]) > 0, rewritten)

    def build_columns(rewritten: Column) -> dict[str, Column]:
        kinds = F.coalesce(rewritten["kinds"], F.array())
        text = F.coalesce(F.substr(rewritten["text"], F.lit(2)), "text")
        return {"text": text, "n_pseudonyms": F.size(kinds), "pseudonym_kinds": kinds}

    entries = F.transform(
        extract_matches(padded, pattern, 1),
        lambda match: _longest_valid_match(match, cipher, formats),
    )
    return with_derived_columns(docs, bind_once(entries, rewrite_text), build_columns)


def pseudonymise(
    docs: DataFrame, key: str, formats: tuple[PiiFormat, ...] = PII_FORMATS
) -> DataFrame:
    """Replace each valid PII value in `text`, and add `n_pseudonyms` and `pseudonym_kinds` (in order of occurrence).

    Invalid values and null or empty texts are left unchanged. Overlaps resolve to the leftmost, then longest, value.
    Anyone with `key`, or with access to the query plan or event log, can reverse the pseudonymisation.
    """
    return _replace_values(docs, Feistel(key), formats)


def depseudonymise(
    docs: DataFrame, key: str, formats: tuple[PiiFormat, ...] = PII_FORMATS
) -> DataFrame:
    """Reverse `pseudonymise`.

    A restored date may gain leading zeros or a full month name. A card number is restored incorrectly if its pseudonym
    happens to form another valid card number with the four digits preceding it.
    """
    return _replace_values(docs, Feistel(key, inverse=True), formats)
