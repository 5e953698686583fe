"""Content and boilerplate hints from tags, ARIA roles, classes and ids, used only to weight text."""

from __future__ import annotations

import re

from tracekiln.llm.html_lines import HEADING_TAGS, Block

# Weights for a block that is clearly boilerplate, one whose class or id partially matches a
# boilerplate keyword, and a partial match that may just be a page wrapper.
PLAIN_MARK = 1 / 16
PARTIAL_MARK = 1 / 4
DOUBTFUL_MARK = 1 / 2

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_LANDMARK_TAGS = frozenset("nav aside header footer menu dialog".split())
_LANDMARK_ROLES = frozenset(
    "navigation banner contentinfo complementary search menu menubar toolbar dialog alert "
    "alertdialog form".split()
)
_COMMENT_WORDS = frozenset("comment comments replies".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar header masthead "
    "topbar footer copyright sidebar aside widget related recommended trending share sharing "
    "social notice cookie cookies consent gdpr popup modal newsletter subscribe signup login "
    "ad ads advert adverts advertisement advertising banner promo sponsor sponsored "
    "discussion".split()
)
_ARTICLE_WORDS = frozenset(
    "article body content continued entry post story text".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" describe the page, not the element's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:\b|_)(?:has|no|with|without|tag|category)[-_]\S*"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def compute_block_weight(block: Block, may_be_wrapper: bool, in_article: bool) -> float:
    """Return a weight from 1 (no boilerplate hints) down to `PLAIN_MARK` (clearly boilerplate).

    Args:
        may_be_wrapper: whether the block holds most of the page. If so, a form or a class like
            "sidebar-layout" is more likely an article wrapper than boilerplate.
        in_article: whether the block is inside an article, where a section id such as
            "related-work" names a topic.
    """
    if is_landmark(block):
        return PLAIN_MARK
    id_is_topic = block.tag in HEADING_TAGS or in_article and block.tag == "section"
    has_boilerplate_hint = block.tag == "form"
    for attribute in block.attributes.keys() & {"class", "id"}:
        for words in _names(block, attribute):
            if id_is_topic and attribute == "id":
                words = (
                    []
                    if block.tag in HEADING_TAGS
                    else _COMMENT_WORDS.intersection(words)
                )
            if not _BOILERPLATE_WORDS.isdisjoint(words):
                if _BOILERPLATE_WORDS.issuperset(
                    words
                ) or not _COMMENT_WORDS.isdisjoint(words):
                    return PLAIN_MARK
                has_boilerplate_hint = True
    return (
        (DOUBTFUL_MARK if may_be_wrapper else PARTIAL_MARK)
        if has_boilerplate_hint
        else 1.0
    )


def is_landmark(block: Block) -> bool:
    """Return whether the block has a non-content tag or role, or is marked as a comment section."""
    attributes = block.attributes
    is_comment_section = (
        attributes.get("id") in _COMMENT_WORDS
        or attributes.get("class") in _COMMENT_WORDS
    )
    has_landmark_markup = (
        block.tag in _LANDMARK_TAGS or attributes.get("role") in _LANDMARK_ROLES
    )
    return has_landmark_markup or is_comment_section and block.tag not in HEADING_TAGS


def is_article(block: Block) -> bool:
    attributes = block.attributes
    return (
        "article" in (block.tag, attributes.get("role"))
        or attributes.get("itemprop") == "articleBody"
    )


def is_main(block: Block) -> bool:
    return "main" in (block.tag, block.attributes.get("role"))


def has_content_class_or_id(block: Block) -> bool:
    """Return whether a class or the id contains a content keyword such as "story" or "body"."""
    names = [*_names(block, "class"), *_names(block, "id")]
    return any(not _ARTICLE_WORDS.isdisjoint(words) for words in names)


def _names(block: Block, attribute: str) -> list[list[str]]:
    """Tokenize each name in the attribute into lowercase words, ignoring modifier classes."""
    names = _MODIFIER_CLASS_PATTERN.sub(
        "", block.attributes.get(attribute) or ""
    ).split()
    return [
        [*map(str.lower, words)]
        for words in map(_NAME_WORD_PATTERN.findall, names)
        if words
    ]
