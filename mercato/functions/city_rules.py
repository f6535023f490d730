"""City-name repair rules.

Each rule list is ordered and applied first-match-wins to the trimmed, lower-cased
city.  A rule is ``(kind, patterns, result)``: ``"in"`` matches any of the listed
names exactly, ``"like"`` matches a SQL LIKE pattern case-insensitively.  A result
of ``None`` turns the city into NULL.  The three lists deliberately differ, as the
source system's cleaning did for zip-code points, sellers and customers.
"""

from __future__ import annotations

# Repairs for the voted city of each zip code (accents, encoding damage, suffixes),
# in the order they are tried.
GEOLOCATION_CITY_RULES = [
    ("in", ("* cidade",), None),
    ("in", ("...arraial do cabo",), "Arraial do Cabo"),
    ("in", ("´teresopolis",), "Teresópolis"),
    ("in", ("4º centenario", "4o. centenario"), "Quarto Centenário"),
    ("in", ("alta floresta d'oeste",), "Alta Floresta d'Oeste"),
    ("in", ("alvorada d'oeste",), "Alvorada d'Oeste"),
    ("in", ("antunes (igaratinga)",), "Antunes (Igaratinga)"),
    ("in", ("aparecida d'oeste",), "Aparecida d'Oeste"),
    ("in", ("apicum-acu",), "Apicum-Açu"),
    ("in", ("arco-iris",), "Arco-Íris"),
    ("in", ("arraial d'ajuda",), "Arraial d'Ajuda"),
    ("like", ("bacaxa%",), "Bacaxá (Saquarema)"),
    ("in", ("bandeirantes d'oeste",), "Bandeirantes d'Oeste"),
    ("in", ("barra d'alcantara", "barra d'alcântara"), "Barra d'Alcântara"),
    ("in", ("biritiba-mirim",), "Biritiba-Mirim"),
    ("like", ("california da barra%",), "Califórnia da Barra (Barra do Piraí)"),
    ("like", ("campo alegre de lourdes%",), "Campo Alegre de Lourdes"),
    ("in", ("ceara-mirim", "ceará-mirim"), "Ceará-Mirim"),
    ("in", ("colonia z-3", "colônia z-3"), "Colônia Z-3 (Pelotas)"),
    ("in", ("conceicao do lago-acu", "conceição do lago-açu"), "Conceição do Lago-Açu"),
    ("in", ("conquista d'oeste",), "Conquista d'Oeste"),
    ("in", ("diamante d'oeste",), "Diamante d'Oeste"),
    ("in", ("dias d'avila", "dias d'ávila"), "Dias d'Ávila"),
    ("in", ("embu-guacu", "embu-guaçu"), "Embu-Guaçu"),
    ("in", ("encantado d'oeste",), "Encantado d'Oeste"),
    ("in", ("entre-ijuis", "entre-ijuís"), "Entre-Ijuís"),
    ("in", ("estrela d'oeste",), "Estrela d'Oeste"),
    ("in", ("figueiropolis d'oeste", "figueirópolis d'oeste"), "Figueirópolis d'Oeste"),
    ("in", ("florian&oacute;polis",), "Florianópolis"),
    ("in", ("gloria d'oeste",), "Glória d'Oeste"),
    ("in", ("governador dix-sept rosado",), "Governador Dix-Sept Rosado"),
    ("in", ("guajara-mirim", "guajará-mirim"), "Guajará-Mirim"),
    ("in", ("guarani d'oeste",), "Guarani d'Oeste"),
    ("in", ("guarda-mor",), "Guarda-Mor"),
    ("in", ("guarulhos-sp",), "Guarulhos"),
    ("in", ("herval d' oeste", "herval d'oeste"), "Herval d'Oeste"),
    ("in", ("igarape-acu", "igarapé-açu"), "Igarapé-Açu"),
    ("in", ("igarape-miri", "igarapé-miri"), "Igarapé-Miri"),
    ("like", ("itabatan%",), "Itabatan (Mucuri)"),
    ("in", ("itapecuru-mirim",), "Itapecuru-Mirim"),
    ("in", ("itapejara d'oeste",), "Itapejara d'Oeste"),
    ("in", ("itaporanga d'ajuda",), "Itaporanga d'Ajuda"),
    ("like", ("jacare %",), "Jacaré (Cabreúva)"),
    ("in", ("ji-parana", "ji-paraná"), "Ji-Paraná"),
    ("in", ("lagoa d'anta",), "Lagoa d'Anta"),
    ("like", ("lambari%",), "Lambari d'Oeste"),
    ("in", ("maceia³",), "Maceió"),
    ("in", ("machadinho d'oeste",), "Machadinho d'Oeste"),
    ("in", ("mae d'agua", "mãe d'água"), "Mãe d'Água"),
    ("in", ("mirassol d'oeste",), "Mirassol d'Oeste"),
    ("in", ("mogi-guacu",), "Mogi-Guaçu"),
    ("in", ("mogi-mirim",), "Mogi-Mirim"),
    ("like", ("monte gordo%",), "Monte Gordo (Camaçari)"),
    ("in", ("nao-me-toque", "não-me-toque"), "Não-Me-Toque"),
    ("in", ("naque-nanuque",), "Naque"),
    ("in", ("nova brasilandia d'oeste", "nova brasilândia d'oeste"), "Nova Brasilândia d'Oeste"),
    ("in", ("olho d'agua", "olho d'água"), "Olho d'Água"),
    ("in", ("olho d'agua das cunhas", "olho d'água das cunhãs"), "Olho d'Água das Cunhãs"),
    ("in", ("olho d'agua das flores", "olho d'água das flores"), "Olho d'Água das Flores"),
    ("in", ("olho d'água do casado",), "Olho d'Água do Casado"),
    ("in", ("olho d'água do piauí",), "Olho d'Água do Piauí"),
    ("in", ("olho d'agua grande",), "Olho d'Água Grande"),
    ("like", ("olho-d%borges%",), "Olho d'Água do Borges"),
    ("in", ("olhos d'agua", "olhos d'água"), "Olhos d'Água"),
    ("in", ("olhos d'agua do oeste",), "Olhos d'Água do Oeste"),
    ("in", ("palmeira d'oeste",), "Palmeira d'Oeste"),
    ("in", ("paraná d'oeste",), "Paraná d'Oeste"),
    ("in", ("pariquera-acu", "pariquera-açu"), "Pariquera-Açu"),
    ("in", ("pau d'arco",), "Pau d'Arco"),
    ("in", ("peixe-boi",), "Peixe-Boi"),
    ("like", ("penedo%",), "Penedo (Itatiaia)"),
    ("in", ("perola d'oeste", "pérola d'oeste"), "Pérola d'Oeste"),
    ("in", ("pindaré-mirim",), "Pindaré-Mirim"),
    ("in", ("pingo-d agua", "pingo-d'agua"), "Pingo-d'Água"),
    ("like", ("praia grande%",), "Praia Grande (Fundão)"),
    ("in", ("quilometro 14 do mutum",), "Quilômetro 14 do Mutum"),
    ("in", ("rancho alegre d'oeste",), "Rancho Alegre d'Oeste"),
    ("like", ("realeza%",), "Realeza (Manhuaçu)"),
    ("in", ("riacho fundo 2",), "Riacho Fundo II"),
    ("like", ("rio de janeiro%",), "Rio de Janeiro"),
    ("in", ("sa£o paulo",), "São Paulo"),
    ("in", ("santa bárbara d`oeste", "santa barbara d'oeste", "santa bárbara d'oeste"), "Santa Bárbara d'Oeste"),
    ("in", ("santa clara d'oeste",), "Santa Clara d'Oeste"),
    ("in", ("santa luzia d'oeste",), "Santa Luzia d'Oeste"),
    ("in", ("santa rita d'oeste",), "Santa Rita d'Oeste"),
    ("in", ("sant'ana do livramento",), "Santana do Livramento"),
    ("in", ("sao felipe d'oeste", "são felipe d'oeste"), "São Felipe d'Oeste"),
    ("in", ("sao joao d'alianca", "são joão d'aliança"), "São João d'Aliança"),
    ("like", ("são joão do pau%",), "São João do Pau d'Alho"),
    ("in", ("sao jorge d'oeste", "são jorge d'oeste"), "São Jorge d'Oeste"),
    ("in", ("sapucai-mirim", "sapucaí-mirim"), "Sapucaí-Mirim"),
    ("in", ("sitio d'abadia",), "Sítio d'Abadia"),
    ("like", ("tamoios%",), "Tamoios (Cabo Frio)"),
    ("in", ("tanque d'arca",), "Tanque d'Arca"),
    ("in", ("tome-acu", "tomé-açu", "tomé-açú"), "Tomé-Açu"),
    ("in", ("varre-sai",), "Varre-Sai"),
    ("in", ("vau-acu",), "Vau-Açu"),
    ("like", ("venda nova%",), "Venda Nova do Imigrante"),
    ("in", ("venha-ver",), "Venha-Ver"),
    ("like", ("vitorinos%",), "Vitorinos (Alto Rio Doce)"),
    ("in", ("xangri-la", "xangri-lá"), "Xangri-Lá"),
    ("in", ("xique-xique",), "Xique-Xique"),
]

# Seller city rules, tried in order (LIKE patterns, case-insensitive); an e-mail
# address in the city field gives NULL.
SELLER_CITY_RULES = [
    ("like", ("%santo andre%",), "Santo André"),
    ("like", ("%sao paulo%",), "são paulo"),
    ("like", ("%maua%",), "mauá"),
    ("like", ("%mogi das cruzes%",), "mogi das cruzes"),
    ("like", ("%rio de janeiro%",), "rio de janeiro"),
    ("like", ("%barbacena%",), "barbacena"),
    ("like", ("%andira%",), "andirá"),
    ("like", ("%pinhais%",), "pinhais"),
    ("like", ("%santa barbara d%oeste%",), "santa barbara"),
    ("like", ("%ribeirao preto%",), "ribeirao preto"),
    ("like", ("%carapicuiba%",), "carapicuiba"),
    ("like", ("%sao sebastiao da grama%",), "sao sebastiao da grama"),
    ("like", ("%jacarei%",), "jacarei"),
    ("like", ("%Sp / sp",), "são paulo"),
    ("like", ("%porto seguro%",), "porto seguro"),
    ("like", ("%Novo hamburgo%",), "novo hamburgo"),
    ("like", ("%Cariacica%",), "cariacica"),
    ("like", ("%Sa~o paulo%",), "são paulo"),
    ("like", ("%Sbc/sp%",), "são paulo"),
    ("like", ("%vendas@%",), None),
]

# Customer city names with a fixed result, tried in order before the cutting rules
# (LIKE patterns, case-insensitive).
CUSTOMER_CITY_RULES = [
    ("like", ("%santo andre%",), "Santo André"),
    ("like", ("%sao paulo%",), "São Paulo"),
    ("like", ("%maua%",), "Mauá"),
    ("like", ("%mogi das cruzes%",), "Mogi das Cruzes"),
    ("like", ("%rio de janeiro%",), "Rio de Janeiro"),
    ("like", ("%barbacena%",), "Barbacena"),
    ("like", ("%ji-parana%",), "Ji-Paraná"),
    ("like", ("%andira%",), "andirá"),
    ("like", ("%pinhais%",), "Pinhais"),
    ("like", ("%santa barbara d%oeste%",), "santa barbara"),
    ("like", ("%ribeirao preto%",), "ribeirao preto"),
    ("like", ("%carapicuiba%",), "carapicuiba"),
    ("like", ("%sao sebastiao da grama%",), "sao sebastiao da grama"),
    ("like", ("%jacarei%",), "jacarei"),
    ("like", ("%Sp / sp",), "são paulo"),
    ("like", ("%porto seguro%",), "porto seguro"),
    ("like", ("%Novo hamburgo%",), "novo hamburgo"),
    ("like", ("%Cariacica%",), "cariacica"),
    ("like", ("%Sa~o paulo%",), "são paulo"),
    ("like", ("%Sbc/sp%",), "são paulo"),
    ("like", ("%SAO PAULO%",), "São Paulo"),
    ("like", ("%RIO DE JANEIRO%",), "Rio de Janeiro"),
    ("like", ("%BELO HORIZONTE%",), "Belo Horizonte"),
    ("like", ("%BRASILIA%", "%BRASÍLIA%"), "Brasília"),
    ("like", ("%CURITIBA%",), "Curitiba"),
    ("like", ("%PORTO ALEGRE%",), "Porto Alegre"),
    ("like", ("%SALVADOR%",), "Salvador"),
    ("like", ("%RECIFE%",), "Recife"),
    ("like", ("%FORTALEZA%",), "Fortaleza"),
]
