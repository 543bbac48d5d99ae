"""String expressions for URLs, labels and HTML."""

from collections.abc import Callable, Collection
from string import Template

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    split_part,
    substr,
    substring_index,
    transform,
    try_reflect,
    upper,
    when,
)

HOMEPAGE = "homepage"
PLAIN_NAME_LENGTH = 40

# HTML special characters and their entities. The ampersand must be replaced first to avoid double escaping.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&#34;", "'": "&#39;"}


def clean_url(permalink: Column | str) -> Column:
    """Remove the duplicated URL scheme that the CMS sometimes writes, in a single pass."""
    return replace(permalink, lit("https://https://"), lit("https://"))


def url_category(url: Column) -> Column:
    """Extract the first path segment of ``https://host/segment/...``, defaulting to ``homepage``."""
    segment = split_part(url, lit("/"), lit(4))
    return coalesce(nullif(segment, lit("")), lit(HOMEPAGE))


def post_category() -> Column:
    """Derive a post's category from its permalink."""
    return url_category(clean_url("permalink"))


def page_address(url: Column | str) -> Column:
    """Strip the query string and fragment from a URL."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def referrer_source(referrer: Column) -> Column:
    """Return the referrer host without ``www.``, ``(direct)`` if there is no referrer, or ``(other)`` if no host."""
    host = regexp_replace(
        lower(regexp_extract(referrer, "://([^/:?#]*)", 1)), r"^www\.", ""
    )
    return when(host != "", host).when(referrer != "", "(other)").otherwise("(direct)")


def plain_text(html: Column) -> Column:
    """Strip HTML tags, lowercase the text and decode entities using Apache Commons Text (bundled with Spark)."""
    stripped = lower(regexp_replace(html, "</?[A-Za-z][^<>]*>", " "))
    unescape_method = lit("org.apache.commons.text.StringEscapeUtils"), lit(
        "unescapeHtml4"
    )
    decoded = coalesce(
        when(stripped.contains("&"), try_reflect(*unescape_method, stripped)), stripped
    )
    return regexp_replace(decoded, r"&#?\w+;", " ")


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words. Uppercasing first makes the German sharp s and ``SS`` equivalent."""
    return transform(
        regexp_extract_all(upper(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0), lower
    )


def string_array_literal(values: Collection[str]) -> Column:
    """Build an ``array<string>`` literal that keeps its type even when empty."""
    return lit(list(values)).cast("array<string>")


def capitalize_label(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest."""
    first_char = substr(text, lit(1), lit(1))
    return concat(upper(first_char), substr(lower(text), length(lower(first_char)) + 1))


def escape_html(text: Column) -> Column:
    for character, entity in HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def fill_template(
    template: str, allowed_names: Collection[str], get_value: Callable[[str], Column]
) -> Column:
    """Replace each ``$name`` placeholder in a :class:`string.Template` with ``get_value(name)``."""
    escaped_template = Template(template.replace("%", "%%"))
    placeholders = escaped_template.get_identifiers()
    if unknown_names := sorted(set(placeholders) - set(allowed_names)):
        raise ValueError(
            f"the template names unknown values {unknown_names}; known ones are {sorted(allowed_names)}"
        )
    pattern = escaped_template.substitute(
        {name: f"%{position}$s" for position, name in enumerate(placeholders, start=1)}
    )
    return format_string(pattern, *map(get_value, placeholders))


def site_folder(site: Column | str) -> Column:
    """Build a short directory name that is unique per site, even on case-insensitive file systems.

    Short lowercase slugs are used as is. Any other name becomes a truncated slug, a dot and a hash of the full name.
    """
    site = col(site) if isinstance(site, str) else site
    slug = left(regexp_replace(lower(site), "[^a-z0-9]+", "-"), lit(PLAIN_NAME_LENGTH))
    hashed_name = concat(slug, lit("."), left(sha2(site, 256), lit(32)))
    return when(site.rlike(rf"\A[a-z0-9-]{{1,{PLAIN_NAME_LENGTH}}}\z"), site).otherwise(
        hashed_name
    )
