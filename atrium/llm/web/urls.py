"""URL encoding and SURT canonicalization for web archives."""

from __future__ import annotations

import re
import string
from urllib.parse import quote

_URL_PATTERN = re.compile(
    r"(?:([a-z][a-z0-9+.-]*)://)?(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
)
_PORT_PATTERN = re.compile(r":\d*$")
_IP_HOST_PATTERN = re.compile(r"[\d.]+|\[.*\]")
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}


def to_target_uri(url: str | None) -> str:
    """Percent-encode a URL as printable ASCII without spaces; ``about:blank`` if null or empty."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def to_surt_key(url: str | None) -> str:
    """Return a SURT key, which sorts a site's pages together: ``org,example,blog)/post?a=1&b=2``.

    Canonicalization ignores the scheme, user info, default port, leading ``www``, fragment, case
    and query parameter order. Any string is accepted, even if it is not a valid URL.
    """
    scheme, authority, path, query = _URL_PATTERN.match(
        to_target_uri(url).lower()
    ).groups()
    host = _PORT_PATTERN.sub("", authority)
    port = authority[len(host) :]
    host = host.strip(".").removeprefix("www.")
    if not _IP_HOST_PATTERN.fullmatch(host):
        host = ",".join(reversed(host.split(".")))
    if port in (":", _DEFAULT_PORTS.get(scheme)):
        port = ""
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{host}{port}){path or '/'}{sorted_query}"


def get_surt_prefixes(url: str | None, match_type: str) -> list[str]:
    """Return the index line prefixes for an ``exact``, ``prefix`` or ``domain`` match on a URL."""
    key = to_surt_key(url)
    host = _PORT_PATTERN.sub("", key.partition(")")[0])
    return {
        "exact": [f"{key} "],
        "prefix": [key],
        "domain": [host + delimiter for delimiter in "),:"],
    }[match_type]
