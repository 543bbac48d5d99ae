"""Format report pages as MIME email messages that any mail program can send, e.g. ``sendmail -t < report.eml``."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from email.utils import format_datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    base64,
    coalesce,
    concat,
    concat_ws,
    encode,
    format_string,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    transform,
    unbase64,
    when,
)

from inkmeter.functions.text import string_array_literal

# Headers for a single-part HTML message.
CONTENT_HEADERS = {
    "MIME-Version": "1.0",
    "Content-Type": 'text/html; charset="utf-8"',
    "Content-Transfer-Encoding": "base64",
}

# MIME limits encoded lines to 76 characters. Nine subject characters fit on one line regardless of their UTF-8 size.
LINE_LENGTH = 76
SUBJECT_CHARACTERS_PER_LINE = 9


def _parse_addresses(addresses: str) -> list[str]:
    return list(dict.fromkeys(filter(None, map(str.strip, addresses.split(",")))))


@dataclass(frozen=True)
class MailRouting:
    """Report sender and recipients, as comma-separated addresses.

    ``site_recipients`` overrides the default ``recipients`` for sites whose name matches exactly.
    """

    sender: str
    recipients: str
    site_recipients: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for addresses in (self.sender, self.recipients, *self.site_recipients.values()):
            if not (
                addresses.isascii()
                and addresses.isprintable()
                and _parse_addresses(addresses)
            ):
                raise ValueError(
                    f"{addresses!r} is not a list of addresses in printable ASCII"
                )

    def recipients_of(self, site: Column) -> Column:
        """Return a site's deduplicated recipient addresses in their configured order."""
        overrides = [
            when(site == name, string_array_literal(_parse_addresses(addresses)))
            for name, addresses in self.site_recipients.items()
        ]
        return coalesce(
            *overrides, string_array_literal(_parse_addresses(self.recipients))
        )


# Undeliverable placeholder addresses under the reserved "example" domain, used unless the caller supplies real ones.
EXAMPLE_ROUTING = MailRouting(
    sender="reports@network.example",
    recipients="desk@network.example",
    site_recipients={
        "quillmere": "editor@quillmere.example,sales@network.example",
        "écloraVille": "sales@network.example,editor@ecloraville.example",
    },
)


def _encode_base64(text: Column) -> Column:
    return regexp_replace(base64(encode(text, "UTF-8")), r"\s", "")


def _decode_base64(encoded: Column) -> Column:
    return unbase64(encoded).cast("string")


def _chunk_text(text: Column, length: int) -> Column:
    return regexp_extract_all(text, lit(f"(?s).{{1,{length}}}"), 0)


def build_mail_message(
    site: Column, subject: Column, html: Column, routing: MailRouting, sent_at: datetime
) -> Column:
    """Build a complete ASCII message. The subject and body are base64-encoded, so a site name cannot inject headers."""
    encoded_words = transform(
        _chunk_text(subject, SUBJECT_CHARACTERS_PER_LINE),
        lambda chunk: format_string("=?utf-8?b?%s?=", _encode_base64(chunk)),
    )
    headers = {
        "From": routing.sender,
        "To": array_join(routing.recipients_of(site), ",\n "),
        "Date": format_datetime(sent_at.replace(tzinfo=UTC)),
        "Subject": array_join(encoded_words, "\n "),
        **CONTENT_HEADERS,
    }
    header_lines = [
        concat(lit(f"{name}: "), lit(value)) for name, value in headers.items()
    ]
    return concat_ws(
        "\n", *header_lines, lit(""), _chunk_text(_encode_base64(html), LINE_LENGTH)
    )


def parse_mail_message(message: Column) -> dict[str, Column]:
    """Decode the ``sender``, ``to_header``, ``subject`` and ``html`` of a message from :func:`build_mail_message`."""
    unfolded_headers = replace(
        substring_index(message, "\n\n", 1), lit("\n "), lit(" ")
    )
    sender, to_header, subject = (
        regexp_extract(unfolded_headers, f"(?m)^{name}: (.*)$", 1)
        for name in ("From", "To", "Subject")
    )
    encoded_words = regexp_extract_all(subject, lit(r"=\?utf-8\?b\?([^?]*)\?="), 1)
    return {
        "sender": sender,
        "to_header": to_header,
        "subject": array_join(transform(encoded_words, _decode_base64), ""),
        "html": _decode_base64(substring_index(message, "\n\n", -1)),
    }
