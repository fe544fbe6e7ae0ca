"""Store settings: hosts, search URL, allowed query keys and page selectors."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class StoreProfile:
    """Everything store-specific the jobs need, in one frozen value."""

    home_base: str = "https://home.example"
    home_host: str = "home.example"
    foreign_base: str = "https://foreign.example"
    # Query keys kept by URL canonicalisation.
    allowed_params: tuple[str, ...] = ("node", "rh", "page")
    # Book search on the foreign store: path and query, with the ISBN after p_66%3A.
    search_path: str = ("/s?i=stripbooks&rh=p_66%3A{isbn}&s=relevanceexprank"
                        "&Adv-Srch-Books-Submit.x=16&Adv-Srch-Books-Submit.y=15"
                        "&unfiltered=1&ref=sr_adv_b")
    redirect_marker: str = "picassoRedirect"
    title_placeholder: str = "<missing product title>"
    author_placeholder: str = "<missing author>"
    home_currency: str = "BRL"
    foreign_currency: str = "USD"
    default_country: str = "Brasil"
    max_requests: int = 2_000_000
    max_category_depth: int = 1

    def search_template(self, base: str | None = None) -> tuple[str, str]:
        """The search URL split around the ISBN: (prefix, suffix)."""
        prefix, suffix = self.search_path.split("{isbn}")
        return (base or self.foreign_base) + prefix, suffix


DEFAULT_PROFILE = StoreProfile()
