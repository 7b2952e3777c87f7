"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format.

Every value is permuted within its own format by a Feistel network under a secret
key: a card number stays a valid card number, a date stays a date of the same notation, a
phone number keeps its punctuation.  The permutation is one-to-one, so equal values
stay linked across documents and different ones stay apart, and nothing has to be
looked up or shared between tasks.  Only values that pass their format's checks
change: card numbers by their issuer and check digit, bank accounts (IBAN) by their check
digits, US social security numbers and network addresses by their ranges, dates by
the calendar.  NULL and empty texts stay as they are; equal rows stay equal.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
from bisect import bisect
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

ROUNDS = 8
#: International calling codes; none is the beginning of another.
COUNTRY_CODE = "(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
#: What may stand between two digits of an international phone number.
PHONE_GAP = r"(?:[ \u00a0]?\(|\)[ \u00a0-]?|[ \u00a0./-])?"
#: Sizes of the digit groups on cards.
PRINTED_CARDS = {(4, 4, 4, 4), (4, 6, 5), (4, 6, 4)}
#: First digits of card numbers by issuer, each after the number of digits that its cards have.
ISSUERS = re.compile(
    "(?=(?:.{13}|.{16}|.{19})$)4"
    "|(?=.{16}$)(?:5[1-5]|222[1-9]|22[3-9]|2[3-6]|27[01]|2720)"
    "|(?=.{15}$)3[47]"
    "|(?=.{14,19}$)(?:30[0-5]|3[689])"
    "|(?=.{16,19}$)(?:35(?:2[89]|[3-8])|6011|62|64[4-9]|65)"
    "|(?=.{13,19}$)(?:5018|5020|5038|5893|6304|6759|676[1-3])"
)
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()


def keyed_number(text: str, below: int, key: bytes) -> int:
    """A number from 0 to ``below`` - 1 that looks random without ``key``, whatever the size of ``below``."""
    blocks = range((below.bit_length() + 64) // 512 + 1)
    digest = b"".join(hashlib.blake2b(f"{text}:{i}".encode(), key=key, digest_size=64).digest() for i in blocks)
    return int.from_bytes(digest, "big") % below


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """The place of ``value`` in a keyed permutation of 0 .. size - 1.

    The network works on two halves of a slightly larger square; values that leave
    the range go through it again until they are back.
    """
    side = max(2, math.isqrt(size - 1) + 1)
    while True:
        left, right = divmod(value, side)
        for i in range(ROUNDS):
            left, right = right, (left + keyed_number(f"{kind}:{size}:{i}:{right:x}", side, key)) % side
        value = left * side + right
        if value < size:
            return value


def digits(text: str, key: bytes, kind: str) -> str:
    """``text`` with its digits permuted together; everything else stays."""
    found = re.sub("[^0-9]", "", text)
    fresh = iter(f"{permute(int(found), 10 ** len(found), key, f'{kind}{len(found)}'):0{len(found)}d}")
    return re.sub("[0-9]", lambda _: next(fresh), text)


def check_digit(number: str) -> str:
    """The Luhn check digit that completes ``number``."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(number)))
    return str(-total % 10)


def card_spans(run: str) -> list[tuple[int, int]]:
    """Where card numbers stand in a run of digits and single separators.

    Other numbers, such as expiry dates and security codes, may stand next to them.  All parts of 13 to
    19 digits that begin and end at a separator are tried: first those grouped as
    cards are printed, then longer before shorter ones.  Parts of the run that begin with a group of
    under four digits are no cards but rows of small numbers; only a whole run may begin so.
    Up to 15 digits behind a plus sign are a phone number.
    """
    groups = [m.span() for m in re.finditer("[0-9]+", run)]
    parts = []
    for i, (start, _) in enumerate(groups):
        sizes: tuple[int, ...] = ()
        for a, end in groups[i : i + 19]:
            sizes += (end - a,)
            if sum(sizes) > 19:
                break
            whole = len(sizes) == len(groups)
            dialled = run[0] == "+" and i == 0 and sum(sizes) <= 15
            if sum(sizes) >= 13 and (whole or sizes[0] >= 4) and not dialled:
                parts.append((len(sizes) > 1 and sizes not in PRINTED_CARDS, -sum(sizes), start, end))
    found: list[tuple[int, int]] = []
    for _, _, start, end in sorted(parts):
        number = re.sub("[^0-9]", "", run[start:end])
        at = bisect(found, (start, end))
        apart = (at == 0 or found[at - 1][1] <= start) and (at == len(found) or end <= found[at][0])
        if apart and ISSUERS.match(number) and check_digit(number[:-1]) == number[-1]:
            found.insert(at, (start, end))
    return found


def card(text: str, key: bytes) -> str:
    """Card numbers keep the first digits, which name the issuer; the check digit follows from the others."""
    number = re.sub("[^0-9]", "", text)
    issuer = ISSUERS.match(number)[0]
    fresh = issuer + digits(number[len(issuer) : -1], key, f"card{issuer}")
    fresh = iter(fresh + check_digit(fresh))
    return re.sub("[0-9]", lambda _: next(fresh), text)


def phone(text: str, key: bytes) -> str:
    """Phone numbers keep their country code and punctuation."""
    country = re.match(rf"\+[0-9]{{1,3}}(?=[ (.-])|\+{COUNTRY_CODE}|", text)[0]
    return country + digits(text[len(country) :], key, "phone")


def account_spans(run: str) -> list[tuple[int, int]]:
    """Where an account number stands at the start of ``run``: the longest part of its groups whose check digits are right."""
    for end in sorted({m.start() for m in re.finditer(" |$", run)}, reverse=True):
        number = run[:end].replace(" ", "")
        if 15 <= len(number) <= 34 and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1:
            return [(0, end)]
    return []


def account(text: str, key: bytes) -> str:
    """Bank account numbers (IBAN) keep their country, letters and spaces; the check digits follow from the rest."""
    fresh = digits(text[4:], key, f"account{text[:2]}")
    number = fresh.replace(" ", "") + text[:2] + "00"
    return f"{text[:2]}{98 - int(''.join(str(int(c, 36)) for c in number)) % 97:02d}{fresh}"


def social_security(text: str, key: bytes) -> str:
    """US social security numbers: areas 1 to 899 without 666, groups from 1 to 99 and serials from 1 to 9999."""
    area, group, serial = map(int, text.split("-"))
    place = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    place, serial = divmod(permute(place, 898 * 99 * 9999, key, "social security"), 9999)
    area, group = divmod(place, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def network_address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip").to_bytes(4, "big")))


def day(text: str, key: bytes) -> str | None:
    """Dates written year first or year last, in the order and with the separators they have.

    Days and months lose their leading zeros if one of them is written with a single digit.
    """
    a, sep, b, _, c = re.split("([-/.])", text)
    orders = ["%Y{0}%m{0}%d"] if len(a) == 4 else ["%d{0}%m{0}%Y", "%m{0}%d{0}%Y"] if sep != "/" else ["%m{0}%d{0}%Y", "%d{0}%m{0}%Y"]
    for order in orders:
        try:
            number = dt.datetime.strptime(text, order.format(sep)).toordinal()
        except ValueError:
            continue
        if FIRST_DAY <= number <= LAST_DAY:
            fresh = FIRST_DAY + permute(number - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "day")
            fresh = dt.date.fromordinal(fresh).strftime(order.format(sep))
            return re.sub(r"\b0", "", fresh) if min(len(a), len(b), len(c)) == 1 else fresh
    return None


def letters(text: str, key: bytes, alphabet: str, kind: str) -> str:
    """``text``, all of it in ``alphabet``, permuted among the texts of its length."""
    value = 0
    for c in text:
        value = value * len(alphabet) + alphabet.index(c)
    value, out = permute(value, len(alphabet) ** len(text), key, f"{kind}{len(text)}"), ""
    for _ in text:
        value, i = divmod(value, len(alphabet))
        out = alphabet[i] + out
    return out


def mail(text: str, key: bytes) -> str:
    """Mail addresses keep their domain, case is ignored, and dots and other signs of the name stay in place."""
    name, _, domain = text.rpartition("@")
    found = re.sub("[^a-z0-9]", "", name.lower())
    fresh = iter(letters(found, key, "abcdefghijklmnopqrstuvwxyz0123456789", "mail"))
    return re.sub("[A-Za-z0-9]", lambda _: next(fresh), name) + "@" + domain


def secret(text: str, key: bytes) -> str:
    """Long hexadecimal tokens, such as access keys, stay hexadecimal."""
    fresh = letters(text.lower(), key, "0123456789abcdef", "hex")
    return fresh.upper() if text.upper() == text else fresh


#: What to look for, in the order of trial, and how to replace it.  None leaves the value as it is.
FORMATS: list[tuple[str, Callable[[str, bytes], str | None]]] = [
    (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,320}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", mail),
    (r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", account),
    (r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", social_security),
    (r"(?<![0-9A-Za-z])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{32,64}(?![0-9A-Za-z])", secret),
    (r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])", network_address),
    (r"(?<![0-9./-])(?:[0-9]{4}([-/.])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-/.])[0-9]{1,2}\2[0-9]{4})(?![0-9]|[./-][0-9])", day),
    (r"(?<![0-9])\+?[0-9](?:[ -]?[0-9]){12,}", card),
    (r"(?<![0-9+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])", phone),
    (rf"(?<![0-9+])\+[1-9](?:{PHONE_GAP}[0-9]){{7,14}}(?![0-9])", phone),
]
#: For formats whose pattern finds more than the value: where the values are.
SPANS = {card: card_spans, account: account_spans}
PATTERNS = [(re.compile(pattern), replace) for pattern, replace in FORMATS]


def blank(text: str, done: list[tuple[int, int, str]]) -> str:
    """``text`` with the spans in ``done`` made unreadable, so that later patterns stop at them."""
    out, at = [], 0
    for start, end, _ in sorted(done):
        out += [text[at:start], "\0" * (end - start)]
        at = end
    return "".join(out) + text[at:]


def pseudonymise(text: str, key: bytes) -> str:
    """``text`` with every personal value replaced; a replacement is never replaced again."""
    done: list[tuple[int, int, str]] = []
    left = text
    for pattern, replace in PATTERNS:
        for found in list(pattern.finditer(left)):
            spans = SPANS[replace](found[0]) if replace in SPANS else [(0, len(found[0]))]
            for start, end in spans:
                fresh = replace(found[0][start:end], key)
                if fresh is not None:
                    done.append((found.start() + start, found.start() + end, fresh))
        left = blank(text, done)
    out, at = [], 0
    for start, end, fresh in sorted(done):
        out += [text[at:start], fresh]
        at = end
    return "".join(out) + text[at:]


def with_pseudonyms(docs: DataFrame, key: bytes, column: str = "text") -> DataFrame:
    """``docs`` with the personal values in ``column`` replaced under ``key`` (up to 64 bytes); other columns stay."""

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # All formats but bare mail names hold a digit, so most texts need no further look.
            worth = pc.fill_null(pc.match_substring_regex(batch[column], "[0-9@]"), False)
            fresh = pa.array([pseudonymise(t, key) for t in batch[column].filter(worth).to_pylist()], batch[column].type)
            yield batch.set_column(batch.schema.get_field_index(column), column, pc.replace_with_mask(batch[column], worth, fresh))

    return docs.mapInArrow(replace, docs.schema)
