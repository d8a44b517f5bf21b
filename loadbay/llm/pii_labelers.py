"""PII candidate span extraction and weak-supervision labeling functions.

Each labeler casts a noisy vote: +1 (PII), -1 (not PII) or 0 (abstain). None is reliable alone.
Patterns use possessive quantifiers on groups and match only from the start of a run, which keeps
matching linear and avoids stack overflows on long texts.
"""

from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    struct,
    transform,
    when,
)

from loadbay.llm.spans import CONTEXT_CHARS, bind_once, find_matches, prefix_scan

# Gazetteers: common top-level domains, card issuer prefixes, country calling codes, IBAN countries,
# given names and street types.
_TOP_LEVEL_DOMAINS = "com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|at|pl|se|ca|au|br|mx|in|jp|cn|ru"
_CARD_ISSUER_PREFIXES = "4|5[1-5]|2[2-7]|3[04-8]|6011|62|64[4-9]|65"
_CALLING_CODES = (
    "1|7|2[07]|3[0-469]|35[1-9]|4[013-9]|42[01]|5[1-8]|6[0-6]|8[1246]|9[0-58]|97[0-7]"
)
_IBAN_COUNTRIES = "AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|HU|IE|IT|LU|NL|NO|PL|PT|RO|SE"
_GIVEN_NAMES = (
    "Ahmed|Alice|Ana|Andreas|Anna|Antonio|Barbara|Camille|Carlos|Carmen|Charles|Claire|Daniel|David|Elizabeth|Emily"
    "|Emma|Fatima|Hans|Isabel|James|Jane|Javier|Jean|Jennifer|John|José|Joseph|Juan|Julia|Klaus|Laura|Linda|Louis"
    "|Lucía|Manuel|Maria|María|Marie|Mary|Michael|Michel|Mohamed|Monika|Nathalie|Olivia|Patricia|Paul|Peter|Pierre"
    "|Priya|Richard|Robert|Sarah|Sophie|Stefan|Susan|Thomas|Ursula|William|Wolfgang"
)
_STREET_TYPES = (
    "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Square|Street|Terrace|Way"
)

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_LINKING_WORDS = "address|at|is|me|no|number|on|us"
_NON_PII_CUES = "build|commit|invoice|isbn|model|order|part|ref|release|section|serial|sku|ticket|tracking|version"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _digit_count_between(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: length(_extract_digits(value)).between(min_digits, max_digits)


def _matches_regex(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


def _passes_luhn(value: Column) -> Column:
    doubled_digit_sums = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = reverse(regexp_extract_all(value, lit("[0-9]"), 0)).cast(
        "array<int>"
    )
    terms = transform(
        reversed_digits,
        lambda digit, i: when(i % 2 == 1, doubled_digit_sums[digit]).otherwise(digit),
    )
    return aggregate(terms, lit(0), lambda acc, term: (acc + term) % 10) == 0


def _looks_like_card(value: Column) -> Column:
    """Check card length and digit grouping. Abstain on ungrouped digits of valid length, which could be any number."""
    return when(~_digit_count_between(14, 19)(value), False).when(
        value.rlike(r"^\d{4}([ -]\d{3,6}){2,4}$"), True
    )


def _passes_mod_97(value: Column) -> Column:
    rotated = regexp_replace(value, "^(.{4})(.*)", "$2$1")
    numbers = transform(
        regexp_extract_all(rotated, lit(r"\w"), 0),
        lambda char: conv(char, 36, 10).cast("int"),
    )
    return (
        aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


def _abstain(value: Column) -> Column:
    return lit(None).cast("boolean")


class PiiType(NamedTuple):
    """Context cues and format, checksum and gazetteer checks for a PII type. Checks return true, false or null."""

    cues: str
    well_formed: Callable[[Column], Column] = _abstain
    checks_out: Callable[[Column], Column] = _abstain
    listed: Callable[[Column], Column] = _abstain


PII_TYPES = {
    "email": PiiType(
        "e-?mail|mailto|contact|write to|courriel|correo|kontakt",
        well_formed=_matches_regex(r"^\w.*[A-Za-z]{2}$"),
        listed=_matches_regex(rf"(?i)\W(?:{_TOP_LEVEL_DOMAINS})$"),
    ),
    "ip": PiiType(
        "ip|ipv4|ipv6|address|host|client|login from",
        well_formed=_matches_regex(
            rf"^(?:{_OCTET}(?:\.{_OCTET}){{3}}|\w+(?::\w+){{7}})$"
        ),
        listed=lambda value: when(value.rlike(r"^(?:0|127|255)\."), False),
    ),
    "card": PiiType(
        "card|visa|mastercard|amex|carte|tarjeta|kreditkarte",
        well_formed=_looks_like_card,
        checks_out=_passes_luhn,
        # About 30% of all numbers start with a valid issuer prefix, so only an unknown prefix is informative.
        listed=lambda value: when(~value.rlike(f"^(?:{_CARD_ISSUER_PREFIXES})"), False),
    ),
    "phone": PiiType(
        "phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono",
        well_formed=_digit_count_between(10, 15),
        listed=_matches_regex(rf"^(?:\+(?:{_CALLING_CODES})|\(?[2-9])"),
    ),
    "ssn": PiiType(
        "ssn|social security",
        well_formed=_matches_regex(r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)"),
    ),
    "iban": PiiType(
        "iban|account|konto|compte|cuenta",
        checks_out=_passes_mod_97,
        listed=_matches_regex(f"^(?:{_IBAN_COUNTRIES})"),
    ),
    "name": PiiType(
        r"mr|mrs|ms|dr|prof|herr|frau|mme|monsieur|señor|señora|dear|name is|name|signed",
        listed=_matches_regex(f"^(?:{_GIVEN_NAMES}) "),
    ),
    "address": PiiType(
        "address|lives at|live at|ship to|adresse|dirección",
        listed=_matches_regex(f" (?:{_STREET_TYPES})$"),
    ),
}


class CandidateFinder(NamedTuple):
    """A candidate extraction pattern, applied only to texts that match the ``needs`` prefilter regex.

    Candidates that satisfy the ``base`` predicate are always treated as PII.
    ``split`` maps a text's matches to candidates; the default is one candidate per match.
    """

    kind: str
    pattern: str
    needs: str
    base: Callable[[Column], Column] = lambda value: lit(False)
    split: Callable[[Column], Column] = lambda matches: matches


_LOCAL_PART = "[A-Za-z0-9._%+-]"
_TITLES = "Dear|Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Monsieur|Señor|Señora"


def _extract_name_candidates(matches: Column) -> Column:
    """Return a candidate for each suffix of a run of capitalised words, unless it is one word or starts with a title.

    ``value`` holds only the first two words, which is all the labelers evaluate and keeps long runs cheap.
    """

    def expand_match(match: Column, words: Column) -> Column:
        def build_candidate(next_word_offset: Column, i: Column) -> Column:
            context_indices = sequence(greatest(i - CONTEXT_CHARS, lit(-1)), i - 1)
            preceding_text = concat_ws(
                " ", transform(context_indices, lambda j: get(words, j)), lit("")
            )
            return struct(
                (match["start"] + next_word_offset - length(words[i]) - 1).alias(
                    "start"
                ),
                match["end"].alias("end"),
                concat_ws(" ", words[i], get(words, i + 1)).alias("value"),
                right(
                    concat(match["before"], preceding_text), lit(CONTEXT_CHARS)
                ).alias("before"),
                match["after"].alias("after"),
            )

        candidates = transform(
            prefix_scan(transform(words, lambda word: length(word) + 1), add),
            build_candidate,
        )
        return F.filter(
            candidates,
            lambda candidate: candidate["value"].rlike(
                rf"^(?!(?:{_TITLES}) )\p{{L}}++ "
            ),
        )

    return flatten(
        transform(
            matches,
            lambda match: bind_once(
                F.split(match["value"], " "), lambda words: expand_match(match, words)
            ),
        )
    )


CANDIDATE_FINDERS = (
    CandidateFinder(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: lit(True),
    ),
    CandidateFinder(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "[0-9]", PII_TYPES["ip"].well_formed
    ),
    CandidateFinder(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        "[0-9]",
        lambda value: _digit_count_between(14, 19)(value) & _passes_luhn(value),
    ),
    CandidateFinder(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", "[0-9]", PII_TYPES["phone"].well_formed
    ),
    CandidateFinder(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        r"at[\])]",
    ),
    CandidateFinder("ip", r"(?<![\w:])\p{XDigit}{1,4}(?::\p{XDigit}{1,4}){7}", "[0-9]"),
    CandidateFinder(
        "phone", r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}", "[0-9]"
    ),
    CandidateFinder("ssn", r"[0-9]{3}-[0-9]{2}-[0-9]{4}", "[0-9]"),
    CandidateFinder(
        "iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?", "[0-9]"
    ),
    CandidateFinder(
        "name",
        rf"{_CAPITALISED}(?<!\b(?:{_TITLES})) {_CAPITALISED}(?: {_CAPITALISED}(?![\p{{L}}\d]|[.-]\d))*+",
        "",
        split=_extract_name_candidates,
    ),
    CandidateFinder(
        "address", rf"(?<![\w.-])[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}+", "[0-9]"
    ),
)


def _dispatch_by_pii_type(
    candidate: Column, check: Callable[[PiiType], Column]
) -> Column:
    return coalesce(
        *(
            when(candidate["kind"] == name, check(pii_type))
            for name, pii_type in PII_TYPES.items()
        )
    )


def _follows_cue(candidate: Column, words: str) -> Column:
    """Check whether one of ``words`` precedes the candidate, with at most two linking words in between."""
    return candidate["before"].rlike(
        rf"(?iu)(?<!\p{{L}})(?:{words})(?:\W+(?:{_LINKING_WORDS})){{0,2}}\W*$"
    )


def _is_fragment(candidate: Column) -> Column:
    return candidate["before"].rlike(r"(?:[\p{L}\d]|\d[.-])\z") | candidate[
        "after"
    ].rlike(r"^(?:[\p{L}\d]|[.-]\d)")


# Each labeler returns true, false or null (abstain) for a candidate span.
LABELERS: dict[str, Callable[[Column], Column]] = {
    "regex_format": lambda span: _dispatch_by_pii_type(
        span, lambda pii_type: pii_type.well_formed(span["value"])
    ),
    "regex_checksum": lambda span: _dispatch_by_pii_type(
        span, lambda pii_type: pii_type.checks_out(span["value"])
    ),
    "regex_filler": lambda span: when(
        span["value"].rlike(r"^(?:(\p{L}++) \1|\W?(\d)(?:\W*+\2)++)$"), False
    ),
    "gazetteer": lambda span: _dispatch_by_pii_type(
        span, lambda pii_type: pii_type.listed(span["value"])
    ),
    "context_cue": lambda span: when(
        _dispatch_by_pii_type(span, lambda pii_type: _follows_cue(span, pii_type.cues)),
        True,
    ),
    "context_other_use": lambda span: when(_follows_cue(span, _NON_PII_CUES), False),
    "context_fragment": lambda span: when(_is_fragment(span), False),
}

# Span classifier features in addition to the PII type and votes. No labeler uses these.
CANDIDATE_FEATURES: dict[str, Callable[[Column], Column]] = {
    "after_colon": lambda span: span["before"].rlike(r":\s*\z"),
    "grouped_digits": lambda span: span["value"].rlike(r"\d[ )-]+\d"),
    "overlong": lambda span: length(span["value"]) > 64,
}


def apply_labelers(candidate: Column) -> Column:
    def to_vote(label: Column) -> Column:
        return coalesce(2 * label.cast("int") - 1, lit(0))

    return array(*(to_vote(labeler(candidate)) for labeler in LABELERS.values()))


def find_candidates(text: Column) -> Column:
    """Return all candidates in ``text`` with their ``start``, ``end``, ``kind``, ``base``, ``votes`` and ``traits``."""
    prefilters = sorted({finder.needs for finder in CANDIDATE_FINDERS})

    def apply_finder(finder: CandidateFinder, flags: Column) -> Column:
        candidates = transform(
            finder.split(find_matches(text, finder.pattern)),
            lambda match: match.withField("kind", lit(finder.kind)).withField(
                "base", finder.base(match["value"])
            ),
        )
        return when(flags[prefilters.index(finder.needs)], candidates).otherwise(
            array()
        )

    def annotate_candidate(candidate: Column) -> Column:
        features = array(
            *(feature(candidate).cast("int") for feature in CANDIDATE_FEATURES.values())
        )
        span_fields = (
            candidate[name].alias(name) for name in ("start", "end", "kind", "base")
        )
        return struct(
            *span_fields,
            apply_labelers(candidate).alias("votes"),
            features.alias("traits"),
        )

    prefilter_flags = array(*map(text.rlike, prefilters))
    return transform(
        bind_once(
            prefilter_flags,
            lambda flags: concat(
                *(apply_finder(finder, flags) for finder in CANDIDATE_FINDERS)
            ),
        ),
        annotate_candidate,
    )
