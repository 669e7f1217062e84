"""Host extraction from referer URLs."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


# One match: user info up to the last "@", the host, and a port at the end.
AUTHORITY = r"://(?:[^/?#\n\r\x85\u2028\u2029]*@)?([^/?#]*?)(?::[0-9]*)?(?:[/?#]|\z)"


def url_host(url: Column) -> Column:
    """Host of a URL: after the first ``://`` up to ``/``, ``?``, ``#`` or the end.

    User info up to ``@`` and a ``:port`` suffix are removed; case and
    non-ASCII characters are kept. Null when there is no ``://`` or no host.
    """
    host = F.regexp_extract(url, AUTHORITY, 1)
    return F.when(host != "", host)
