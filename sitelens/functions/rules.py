"""Rule data: keyword lists, token lists and limits used by the extractors.

These values define the behaviour of the jobs and are kept together here so
that they can be reviewed and overridden in one place.
"""

# Tokens that mark a link as an asset rather than a subpage: file extensions
# compared with the last path segment's extension, ignoring case.
ASSET_EXTENSIONS = ("xml", "css", "js", "png", "jpg", "jpeg", "json", "ico")
# A path segment with exactly this name marks a font asset folder.
ASSET_SEGMENT = "fonts"

# Multilingual URL keywords per page category, matched as substrings of the
# lower-cased, percent-decoded path of a link.
CONTACT_KEYWORDS = ("contact", "impressum", "kontakt", "contatti", "contacto", "contato")
LEGAL_KEYWORDS = ("privacy", "legal", "terms", "datenschutz", "confidentialit", "privacidad")
ABOUT_KEYWORDS = (
    "about", "who-we-are", "qui-nous-sommes", "über-uns", "somos",
    "mission", "om-os", "sobre-nos", "nous",
)
CATEGORY_KEYWORDS = {
    "contact": CONTACT_KEYWORDS,
    "legal": LEGAL_KEYWORDS,
    "about": ABOUT_KEYWORDS,
}

# Fragments that disqualify a found e-mail address (image names, tracker and
# site-builder hosts, placeholders).
EMAIL_BLOCKLIST = ("sentry", "wixpress", "png", "gif", "jpeg", "example", "jpg")

# Inclusive bounds on the number of digits of a phone number.
PHONE_MIN_DIGITS = 7
PHONE_MAX_DIGITS = 14

# Currency tokens recognised next to an amount, as written on pages.
CURRENCIES = (
    "CHF", "DKK", "SEK", "NOK", "kr", "EUR", "€", "GBP", "£", "PLN", "zł", "TRY",
    "UAH", "ILS", "CAD", "CLP", "USD", "$", "AUD", "CNY", "¥", "HK$", "INR", "₹",
    "SGD", "JPY", "BTC", "XBT", "₿", "ETH", "Ξ",
)
# Extra currency words accepted by the wider entity rules.
ENTITY_CURRENCY_WORDS = ("euro", "euros", "dollar", "dollars", "pound", "pounds")

# Number words one to ten, in order, rewritten as digits inside amounts.
NUMBER_WORDS = ("one", "two", "three", "four", "five", "six", "seven", "eight", "nine", "ten")

# Money magnitudes: the word and its multiplier.
MAGNITUDES = ("million", "millions", "Million", "Millions", "thousand", "thousands")
ENTITY_MAGNITUDES = ("billion", "billions", "bn")

# Currency symbols and special tokens mapped to an ISO code; three-letter
# codes map to themselves upper-cased.  "kr" is ambiguous and maps to null.
CURRENCY_CODES = {
    "$": "USD", "€": "EUR", "£": "GBP", "¥": "JPY", "₹": "INR", "hk$": "HKD",
    "zł": "PLN", "₿": "BTC", "xbt": "BTC", "ξ": "ETH",
}

# Number of links, in walk order, searched for contacts besides the
# categorised ones.
FRONTIER_CAP = 20
# Two links within this many edits are near duplicates.
NEAR_DUPLICATE_EDITS = 2
# A heading needs at least this many words to describe a site.
DESCRIPTION_MIN_WORDS = 3

# Month name prefixes, January to December.
MONTH_PREFIXES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
