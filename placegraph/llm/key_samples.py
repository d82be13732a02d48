"""Fixed samples of random keys and of ordinary identifiers, both as long runs of key characters.

The samples depend on nothing but this file, so a model learned from them judges a string the
same way in every table. Ordinary identifiers are put together from common words in the usual
spellings, with the numbers that names carry: versions, dates, counters, sizes. Placeholders and
other runs that follow a plain pattern are ordinary, too.
"""

from __future__ import annotations

from base64 import b32encode, b64encode
from collections.abc import Iterator
from hashlib import sha256
from random import Random
from string import ascii_letters, ascii_lowercase, digits

WORDS = """
a about access account action active add address after agent all and any api app application area array as asset async at auth available
average back backup bad balance base batch before begin between big binary block board body book boolean boot border both bottom box branch
bridge browser buffer build bundle business but button by bytes cache calendar call camera can cancel card case catalog category cell center
chain change channel char chart check child choice city class clean clear click client clock close cloud cluster code collection color column
command comment commit common company compare complete component compute condition config connection console constant contact container
content context control convert copy core corner count country course create credit current cursor custom customer daily dark data database
date day debug decode default delete delivery depth design detail device dialog dictionary different digest direct disable discount display
distance document does domain done double down download draft driver drop duplicate dynamic each early east edge edit effect element email
employee empty enable encoding end engine enough entry environment equal error event every example exception exchange execute exists expected
experiment export expression extension external factory failed false family fast feature feedback field figure file filter final find first
fixed flag float floor flow folder follow font footer for force foreign form format forward found frame framework free frequency from front full
function future game gateway general generate get global good grade graph great green grid group guide half handler hardware has hash have he
header health height help hidden high history holiday home host hotel hour house how http icon identifier if image implementation import in
index info initial inner input insert inside install instance integer interface internal international interval into invalid inventory invoice
is issue item iterator job join journal json just keep kernel key keyboard kind know label language large last latitude launch layer layout
leader learning left legacy length level library license light limit line link list listener little load local location lock log login long
longitude lookup loop lower machine mail main make manager many map margin market master match material matrix maximum may measure media member
memory menu merge message method metric middle minimum missing mobile mode model modify module money month more morning most mount move multiple
museum music must name native near network never new next night no node normal not note notification null number object of off offer office offset
old on one online only open operation optimizer option or order organization origin other our out outer output over overview owner package page
paint panel paper parameter parent park parse part partition partner password path pattern payment people performance period permission person
phone photo pipeline place plan platform player plugin point policy pool popular position post power prefix prepare present preview previous
price primary print priority private process product profile program progress project property protocol provider proxy public publish purchase
quality quantity query question queue quick quote random range rate ratio raw read ready real reason receive recent record red reduce reference
region register regular relative release remote remove rename render repeat replace reply report repository request require reset resolve
resource response rest restaurant result return review revision right river road role room root rotate round route row rule run runtime safe sale
same sample save scale scan schedule schema school science scope score screen script scroll search season second section security see segment
select send sensor sequence serial series server service session set setting setup shadow shape share she shipping shop short should show side
signal simple single site size sky sleep slow small smart snapshot social socket software some song sort source south space special speed split
sports stable stack staff stage standard start state station statistics status step stock stop storage store story strategy stream street string
strong structure student style subject submit subscription success such suffix summary summer support survey switch symbol sync syntax system
table tag target task team template temporary term test text than that the their theme then there these they thing this thread threshold through
thumbnail ticket time title to toggle token tool top topic total tour town track traffic training transaction transfer transform translation
transport travel tree trigger true try type under union unique unit universal university unknown unlock until up update upgrade upload upper usage
use user utility valid value variable vector vehicle vendor verify version very video view virtual visible visit volume wait walk wall warning was
watch water way weather web website week weight welcome were west what when where which while white who wide widget width will window winter wire
with without word work worker workflow world would wrapper write wrong year yellow yes you young zero zone zoom
aber alle als auch auf aus bahn bei berg bis bruch buch damit dann das dass dem den der des die dienst doch drei durch ein eine einem einen einer
erst es fahrt farbe ganz gebiet gegen gemeinschaft gericht geschichte gesellschaft gesundheit grenze gut haben haupt haus heit hier hoch ich ihr im
immer ist jahr jetzt kann kein keit kinder kirche kraft kunst land leben lich liste mann mehr mensch mit mittel nach nicht noch nur oder ohne ort platz
recht reise richtung schaft schiff schloss schluss schnell schrift schule schutz schwarz sehr sein sich sicherheit sie sind so sprache stadt stelle
strasse tag teil tisch ueber um und ung unter verein verkehr versicherung vertrag verwaltung viel vom von vor waren wasser weg welt wenn werden werk
wetter wie wieder wirtschaft wissenschaft wohnung zeit zeitung zentrum zu zum zur zusammen zwischen
apres au aussi autre aux avec beau beaucoup bien bonjour ce cette chateau chaque chemin chez comme dans depuis des deux developpement donc du eau elle
en encore enfant ensemble entre est et etre eux faire femme feuille fois gens grand gouvernement heure heureux homme il ils jamais jeu jeune jour jusque
la le les leur lieu lui maintenant mais maison meilleur meme ment moins monde mot ne nous nouveau nouvelle ou oui par parce pas pays pendant petit peu
plus pour pourquoi premier prix quand que quel quelque question qui rien rue sans semaine ses si soir son sont sous sur temps toujours tous tout travail
tres trois une vers vie vieux ville voir vous vrai
ahora ano antes aqui bueno cada calle casa ciudad como con cuando cuenta desde dia donde el ella empresa entonces esta este fecha gente gobierno hacer
hasta hombre hoy iglesia lugar luz mas mejor mercado mismo mucho mujer mundo muy nacional noche nombre nosotros nuestro nuevo otro para pero persona
playa porque primero pueblo puede siempre sin sobre tambien tiempo tiene todo trabajo una universidad usuario vida
anche ancora bella bene che chiesa citta come cosa delle dove essere fatto giorno gli grande lavoro molto nella nome oggi ogni parte perche piazza piu
prima quello questo sempre senza sono strada tempo tutti uomo via
aan alleen andere deze dit een gebouw geen gemeente goed groot haar heeft hij huis jaar kerk kunnen maar meer mensen moet naar niet nieuw onder ook plein
straat tijd tussen uit van veel voor waar weer wordt zeer zijn
""".split()
#: Names in which digits are part of a word.
TERMS = """base64 utf8 utf16 latin1 iso8601 iso8859 sha1 sha256 sha512 md5 crc32 ipv4 ipv6 x86 amd64 arm64 win32 int8 int16 int32 int64 uint8 uint32 float32
float64 mp3 mp4 h264 i18n l10n k8s s3 ec2 oauth2 http2 python3 log4j web3 b2b 2d 3d 4k 1st 2nd 3rd 10th 64bit 32bit 100k 24h 7days word2vec covid19""".split()


def random_keys(n: int = 10_000) -> Iterator[str]:
    """Hashes of numbers, each in hexadecimal, base 64, and base 32 in upper and lower case."""
    for i in range(n):
        digest = sha256(b"%d" % i).digest()
        yield digest.hex()
        yield b64encode(digest).decode().rstrip("=")
        yield b32encode(digest).decode().rstrip("=")
        yield b32encode(digest).decode().rstrip("=").lower()


def _number(draw: Random) -> str:
    year, month, day = 1990 + int(draw.random() * 45), 1 + int(draw.random() * 12), 1 + int(draw.random() * 28)
    small, large = int(draw.random() * 30), int(10 ** (draw.random() * 7))
    return draw.choices([str(small), f"v{small}", f"{small:02d}", str(year), f"{year}{month:02d}{day:02d}", f"{year}-{month:02d}-{day:02d}",
                         f"{large:06d}", str(large), str(2 ** (3 + small % 10))])[0]


def _name(draw: Random) -> str:
    """A pronounceable name that is in no word list, as places, people and brands have."""
    return "".join(draw.choices("bcdfghjklmnpqrstvwxyz")[0] + draw.choices("aeiou")[0] for _ in range(2 + int(draw.random() * 3)))


def _pattern(draw: Random) -> str:
    """One character repeated, keys in the order of a keyboard or an alphabet, or the letters of a gene."""
    length, kind = 16 + int(draw.random() * 40), draw.random()
    if kind < 0.4:
        return draw.choices(ascii_letters + digits)[0] * length
    if kind < 0.7:
        row = draw.choices(["qwertyuiopasdfghjklzxcvbnm", "qwertzuiopasdfghjklyxcvbnm", ascii_lowercase, "1234567890", "0123456789"])[0]
        row = row.upper() if draw.random() < 0.5 else row
        start = int(draw.random() * len(row))
        return (row * 5)[start:start + length]
    return "".join(draw.choices("ACGT" if kind < 0.85 else "acgt", k=length))


def ordinary_identifiers(n: int = 40_000) -> Iterator[str]:
    """Two to six words in one of the usual spellings, about half with numbers; some are ruled lines."""
    draw = Random(1)
    for i in range(n):
        if i % 50 == 0:
            yield draw.choices(["+", ""])[0].join(draw.choices("-=_+/", [6, 4, 3, 1, 1])[0] * int(3 + draw.random() * 20) for _ in range(3))
            continue
        parts = [_name(draw) if draw.random() < 0.1 else word for word in draw.choices(WORDS, k=2 + int(draw.random() * 5))]
        if draw.random() < 0.5:
            for _ in range(1 + int(draw.random() * 2)):
                parts.insert(1 + int(draw.random() * len(parts)), _number(draw) if draw.random() < 0.8 else draw.choices(TERMS)[0])
        style = draw.random()
        if style < 0.45:  # camel case, some with a small first letter, some with an abbreviation
            parts = [p.upper() if len(p) < 5 and draw.random() < 0.15 else p.capitalize() for p in parts]
            yield (parts[0].lower() if style < 0.25 else parts[0]) + "".join(parts[1:])
        elif style < 0.55:
            yield "".join(parts)
        elif style < 0.65:
            yield "_".join(parts).upper()
        else:
            yield draw.choices("__--/=+", k=1)[0].join(p.capitalize() if style > 0.95 else p for p in parts)
    for _ in range(n // 10):
        yield _pattern(draw)
