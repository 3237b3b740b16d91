"""Tokenize an HTML element's class, id and role to identify its purpose on the page."""

from __future__ import annotations

import re

HIDDEN = "hidden"
# Tokens that indicate adverts, and those that indicate boilerplate of any kind.
ADVERT_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    """alert alertdialog banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer gdpr hidden masthead menu modal nav navigation
    newsletter notice pagination popup related replies reply search share sidebar signup social
    subscribe toolbar topbar widget""".split()
)
# A header belongs to the article rather than the page if it or its parent has one of these names.
ARTICLE_NAMES = frozenset(["article", "entry", "post", "story"])

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Qualifiers such as "has-sidebar" or "tag-cookies" describe an element's contents or topic rather
# than its purpose, so a name is stripped from the qualifier onwards.
_QUALIFIER_PATTERN = re.compile(
    r"(?<![^\s_-])(?:category|has|no|overflow|tag|topic|with|without)(?=[A-Z_-])\S*+"
)
# Compound names without a separator, such as "mainmenu" or "commentlist".
_COMPOUND_NAME_PATTERN = re.compile(
    "(?:left|main|page|reader|right|side|site|sub|top|user)?"
    f"({'|'.join(sorted(BOILERPLATE_NAMES))})"
    "(?:area|bar|box|container|form|links|list|slot|wrap|wrapper)?"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|(?<!-)visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_element_names(tag: str, attributes: str) -> frozenset[str]:
    """Return the class, id, role and custom tag tokens, plus `HIDDEN` if the element is hidden."""
    custom_tag = tag if "-" in tag else ""
    if not attributes and not custom_tag:
        return frozenset()
    attr_values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    raw_names = " ".join(
        [custom_tag, *(attr_values.get(name, "") for name in ("class", "id", "role"))]
    )
    tokens = [
        _stem(token.lower())
        for token in _WORD_PATTERN.findall(_QUALIFIER_PATTERN.sub("", raw_names))
    ]
    if (
        "hidden" in attr_values
        or attr_values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attr_values.get("style", ""))
    ):
        tokens.append(HIDDEN)
    return frozenset(tokens)


def _stem(token: str) -> str:
    compound_match = _COMPOUND_NAME_PATTERN.fullmatch(token)
    return compound_match[1] if compound_match else token
