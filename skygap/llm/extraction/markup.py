"""HTML tag categories and attribute keywords used as extraction hints. The model learns their importance."""

# Block-level elements, by kind. All others, except custom elements, are treated as inline.
BLOCK_KINDS = {
    "text": "",
    "box": "div section center details summary hgroup address",
    "paragraph": "p pre blockquote",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "figure": "figure figcaption",
    "article": "article",
    "main": "main",
    "nav": "nav menu",
    "header": "header",
    "footer": "footer",
    "aside": "aside dialog",
    "form": "form fieldset legend search",
}
# Common keywords in class, id and role attributes, grouped by page component.
ATTRIBUTE_KEYWORDS = {
    "content": "article body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination skip toc toolbar topnav",
    "top": "brand head header logo masthead top topbar",
    "bottom": "bottom colophon contentinfo copyright foot footer imprint legal",
    "side": "aside complementary more popular rail recommended related side sidebar teaser trending widget",
    "advert": "ad ads adsbygoogle advert advertisement advertising banner partner promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay paywall popup",
    "comments": "comment commentlist comments discussion feedback replies reply respond responses thread",
    "social": "follow share sharing social",
    "signup": "form login newsletter search signup subscribe",
    "meta": "author bio byline categories date meta tags",
}
# Elements that contain code or UI controls. An unclosed raw text element extends to the end of the page.
RAW_TEXT_ELEMENTS = frozenset("script style textarea".split())
SKIPPED_ELEMENTS = RAW_TEXT_ELEMENTS.union(
    "audio button canvas iframe noscript object select svg template title video".split()
)
LINE_BREAK_ELEMENTS = frozenset(["br", "hr"])
VOID_ELEMENTS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "tbody": ("td", "th", "tr", "thead", "tbody"),
}
