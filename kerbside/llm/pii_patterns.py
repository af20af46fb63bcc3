"""Regular expressions (Java syntax) and name lists for PII detection."""

from __future__ import annotations

# Common given names by script and gender. Each name is replaced by another from the same list.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amelia Ana Anna Barbara Camille Carmen Chloé Claire Elena Elizabeth Emily Emma Fatima Giulia Hannah "
        "Isabel Jane Jennifer Jessica Julia Katharina Laura Linda Lucía Maria Marie Marta Mary María Núria Olivia "
        "Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula"
    ).split(),
    ("latin", "male"): (
        "Ahmed Andreas Andrew Antonio Carlos Charles Daniel David François George Giovanni Hans Jacques James Javier "
        "John Jordi Joseph José Juan Jürgen Klaus Lucas Luis Manuel Marco Matthew Michael Miguel Mohammed Nicolas "
        "Oliver Paul Peter Pierre Richard Robert Stefan Thomas William"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "greek",
        "female",
    ): "Αγγελική Βασιλική Γεωργία Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}
# Honorifics that signal a following name. The title itself is not replaced, which preserves the gender.
TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra Господин Госпожа Κυρία Κύριος"
).split()

# Word boundaries consider only digits and Latin, Greek and Cyrillic letters, because text in scripts written without
# spaces can be directly adjacent to an entity.
_LETTERS = r"A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F\u0386-\u052F"
_ALPHANUMERIC = f"0-9{_LETTERS}"
_LEFT_BOUNDARY = rf"(?<![{_ALPHANUMERIC}])"
_RIGHT_BOUNDARY = rf"(?![{_ALPHANUMERIC}])"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

EMAIL = rf"[{_ALPHANUMERIC}][{_ALPHANUMERIC}._%+-]{{0,63}}+@(?:[{_ALPHANUMERIC}-]{{1,63}}\.){{1,8}}[{_LETTERS}]{{2,24}}"
# Order matters: if two patterns match at the same position, the first takes precedence.
NUMBERS = {
    "card": "[2-6][0-9]{3}(?:[ -]?[0-9]{4}){3}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}",
    "ssn": "[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "ip": rf"{_OCTET}(?:\.{_OCTET}){{3}}",
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?[0-9]{3}[ .-]|[0-9]{3}[ .-][0-9]{3}[.-])[0-9]{4}"
        r"|\+[1-9](?:\)?[ .-]?\(?[0-9]){7,14}"
    ),
}

_CAPITAL, _SMALL = (rf"[\p{{{case}}}&&[{_LETTERS}]]" for case in ("Lu", "Ll"))
_NAME = rf"(?:{_CAPITAL}['’])?{_CAPITAL}{_SMALL}{{1,30}}(?:-?{_CAPITAL}{_SMALL}{{1,30}}){{0,2}}"
_GIVEN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
# Do not match inside a longer dotted number, such as a version or a decimal.
_NUMBER = rf"(?=[0-9(+])(?<![0-9]\.)(?:{'|'.join(NUMBERS.values())})(?!\.[0-9])"
_TITLE_PREFIX = rf"(?:{'|'.join(TITLES)})\.? (?:{_NAME} ){{0,2}}"
_GIVEN_NAMES_PREFIX = rf"(?:(?:{_GIVEN}) ){{1,3}}(?:{_CAPITAL}\. )?"

PERSON = rf"(?=\p{{Lu}}){_LEFT_BOUNDARY}(?:{_TITLE_PREFIX}|{_GIVEN_NAMES_PREFIX}){_NAME}{_RIGHT_BOUNDARY}"
NAME_WORD = f"{_LEFT_BOUNDARY}{_NAME}{_RIGHT_BOUNDARY}"
CONTACT = f"{_LEFT_BOUNDARY}(?:{EMAIL}|{_NUMBER}){_RIGHT_BOUNDARY}"
CONTACT_OR_NAME_WORD = f"{_LEFT_BOUNDARY}(?:{EMAIL}|{_NUMBER}|{_NAME}){_RIGHT_BOUNDARY}"
