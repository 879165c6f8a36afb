"""Encodes an element's markup features as bits of a fixed-width tag-path vector.

A feature is a tag name or a dot-prefixed token from a class, id or role attribute. Each sets one
hashed bit, and features with a well-known meaning also set the bit for their semantic role.
"""

import re
import zlib
from functools import lru_cache

# The tags, ARIA roles and conventional class tokens that identify each type of page section.
ROLES = {
    "content": "article main .article .content .entry .main .post .story",
    "menu": "menu nav .breadcrumb .breadcrumbs .menu .nav .navbar .navigation .pagination",
    "header": "header .banner .header .masthead .topbar",
    "footer": "footer .contentinfo .copyright .footer",
    "sidebar": "aside .complementary .related .share .side .sidebar .social .widget",
    "notice": "dialog .alert .consent .cookie .cookies .dialog .hidden .modal .notice .popup",
    "advert": ".ad .ads .advert .advertisement .promo .sponsor .sponsored",
    "form": "button form label select .form .login .newsletter .search .signup .subscribe",
    "comments": ".comment .comments .discussion .replies .reply",
}
PATH_BITS = 96
CONTENT_BIT = 1
BOILERPLATE_BITS = (1 << len(ROLES)) - 1 - CONTENT_BIT

_ROLE_BIT = {
    feature: 1 << bit
    for bit, features in enumerate(ROLES.values())
    for feature in features.split()
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as "has-sidebar" describe the layout around an element, not the element.
_LAYOUT_CLASS = re.compile(r"\b(?:has|no|with|without)[-_]\S+")
_WHOLE_PAGE_TAGS = ("html", "body", "main", "article")


@lru_cache(maxsize=4096)
def mark_bits(tag: str, attributes: str) -> int:
    bits = _ROLE_BIT.get(tag, 0) | _hashed_bit(tag)
    for feature in _attribute_features(attributes):
        bits |= _hashed_bit(feature)
        if tag not in _WHOLE_PAGE_TAGS or (tag, feature) == ("article", ".comment"):
            bits |= _ROLE_BIT.get(feature, 0)
    return bits


def _attribute_features(attributes: str) -> list[str]:
    features = []
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role"):
            tokens = _NAME_PART.findall(_LAYOUT_CLASS.sub("", value))
            features += [f".{token.lower()}" for token in tokens]
        elif name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            features.append(".hidden")
    return features


def _hashed_bit(feature: str) -> int:
    return 1 << len(ROLES) + zlib.crc32(feature.encode()) % (PATH_BITS - len(ROLES))
