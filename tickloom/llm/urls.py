"""Column expressions for parsing and canonicalizing URLs. They accept any string, including malformed URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    url_decode,
    when,
)

from tickloom.llm.columns import ascii_lower, sanitize_text

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Tracking query parameters, which do not affect page content.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|\z)"
# Percent-encodings of unreserved characters: letters, digits and - . _ ~
_UNRESERVED_ESCAPE_PATTERN = "(?i:2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"


def url_host(url: Column) -> Column:
    """Extract the host (after the first `://`, up to `/`, `?` or `#`) and lowercase its ASCII letters.

    Returns an empty string if the URL is null or has no `://`.
    """
    return ascii_lower(regexp_extract(sanitize_text(url), _URL_PARTS_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, up to `?` or `#`. Returns an empty string if the URL is null or has no `://`."""
    return regexp_extract(sanitize_text(url), _URL_PARTS_PATTERN, 2)


def canonicalize_url(url: Column) -> Column:
    """Normalize a URL to the canonical form `host/path?query`, or null if it has no host.

    Strips the scheme, credentials, `www.`, ports 80 and 443, the fragment and tracking parameters. Decodes
    percent-encoded unreserved characters, resolves `.`, `..` and empty segments, and sorts the remaining parameters.
    """
    host = regexp_replace(url_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:80|:443|:)?\z", "")
    segments = F.filter(
        split(_decode_unreserved(url_path(url)), "/"),
        lambda segment: ~segment.isin("", "."),
    )
    path = aggregate(
        segments,
        lit(""),
        lambda acc, segment: when(
            segment == "..", regexp_replace(acc, r"/[^/]*\z", "")
        ).otherwise(concat(acc, lit("/"), segment)),
    )
    params = split(
        _decode_unreserved(regexp_extract(sanitize_text(url), _URL_PARTS_PATTERN, 3)),
        "&",
    )
    query = concat_ws(
        "&",
        sort_array(
            F.filter(
                params,
                lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
            )
        ),
    )
    return concat(
        nullif(host, lit("")), path, regexp_replace(query, r"(?s)^(?=.)", "?")
    )


def _decode_unreserved(component: Column) -> Column:
    # url_decode would also decode all other percent-encodings and turn + into a space, so escape those first.
    escaped = replace(
        regexp_replace(component, f"%(?!{_UNRESERVED_ESCAPE_PATTERN})", "%25"),
        lit("+"),
        lit("%2B"),
    )
    return url_decode(escaped)
