"""The description of one notice source.

Everything that is specific to a portal - its display name, the key that
prefixes global notice ids, its base and detail URLs, the store prefix and the
upstream host whose URLs must not leak into stored blob URLs - lives in one
frozen value, so operators stay generic.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Source:
    name: str
    key: str
    state_code: str
    base_url: str
    detail_path: str
    detail_query: str
    store_prefix: str
    upstream_marker: str

    def detail_url_prefix(self) -> str:
        return f"{self.base_url}{self.detail_path}"

    def key_prefix(self) -> str:
        return f"{self.key}_"


# The state finance bid portal: the source the collection and loading flows serve.
STATE_FINANCE = Source(
    name="State Finance Bids",
    key="bids_statefin_example_gov",
    state_code="ZS",
    base_url="https://bids.statefin.example.gov",
    detail_path="/Bid/Details/",
    detail_query="?AppId=1",
    store_prefix="notices",
    upstream_marker="srm.buy.example.gov",
)


# The state IT bureau's RFP portal: RFP-number folders are collected from its listings.
STATE_IT_BUREAU = Source(
    name="State IT Bureau",
    key="rfps_itb_example_gov",
    state_code="ZS",
    base_url="https://rfps.itb.example.gov",
    detail_path="/its/Admin/Rfp?rfpNumber=",
    detail_query="",
    store_prefix="notices",
    upstream_marker="srm.buy.example.gov",
)


@dataclass(frozen=True)
class BlobStore:
    """Where stored files live: the account URL and the container holding the store paths."""

    account_url: str
    container: str

    def url_prefix(self) -> str:
        return f"{self.account_url}/{self.container}/"


# The document store the loaders write to.
DOCUMENT_STORE = BlobStore(account_url="https://store0.blob.example.net", container="notices")
