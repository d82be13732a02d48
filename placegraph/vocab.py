"""RDF vocabulary of the POI datasets.

Every IRI an operator matches on is a field here, so a dataset published under another
base namespace only needs another ``Vocabulary``.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Vocabulary:
    base: str = "http://example.org/"
    wkt: str = "http://www.opengis.net/ont/geosparql#asWKT"
    wkt_literal: str = "http://www.opengis.net/ont/geosparql#wktLiteral"
    crs: str = "http://www.opengis.net/def/crs/EPSG/0/4326"
    # sub-entity suffixes of a POI IRI: address, phone, geometry, name, accuracy, brand
    sub_entities: tuple[str, ...] = (
        "/address", "/phone", "/geometry", "/name", "/accuracy_info", "/brandname",
    )
    # local names of the anonymised literal predicates under ``def#``
    masked_text: tuple[str, ...] = ("nameValue", "termValue")
    # second-source predicates that keep their object when masking
    keyword_passthrough: tuple[str, ...] = ("hasNoReviews", "hasRating", "hasSentiment")
    anon_base: str = "http://anon.example.org/"
    extra: dict = field(default_factory=dict)

    @property
    def ns_def(self) -> str:
        return self.base + "def#"

    @property
    def poi_prefix(self) -> str:
        return self.base + "id/poi/"

    @property
    def term_prefix(self) -> str:
        return self.base + "id/term/"

    @property
    def category(self) -> str:
        return self.ns_def + "category"

    @property
    def term_value(self) -> str:
        return self.ns_def + "termValue"

    @property
    def number(self) -> str:
        return self.ns_def + "number"

    @property
    def contact_value(self) -> str:
        return self.ns_def + "contactValue"

    @property
    def post_code(self) -> str:
        return self.ns_def + "postCode"

    @property
    def accuracy_value(self) -> str:
        return self.ns_def + "accuracyValue"

    @property
    def name_value(self) -> str:
        return self.ns_def + "nameValue"

    @property
    def second_category(self) -> str:
        return self.base + "hasYelpCategory"

    @property
    def rating(self) -> str:
        return self.base + "hasRating"

    @property
    def review_count(self) -> str:
        return self.base + "hasNoReviews"

    @property
    def sentiment(self) -> str:
        return self.base + "hasSentiment"


DEFAULT_VOCAB = Vocabulary()
