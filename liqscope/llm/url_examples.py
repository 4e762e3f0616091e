"""A small labelled table of URLs from which the URL filter learns. All of them are invented for this purpose."""

#: Gambling, adult content, pill shops, dubious loans, fakes, cracked software, trackers and link farms.
BLOCKED = """
http://www.royal-casino-slots.example/en/bonus
https://casino-king.example.com/free-spins/
http://online-casino24.example.net/de/roulette.html
https://m.lucky-casino.example.org/jackpot
http://casinobonus.example/deposit?ref=88
https://vegas-slots.example.com/win-big
http://slot-machines-free.example.net/play/33
https://best-bets.example.org/en/football/odds
http://www.sports-betting-tips.example/today
https://bet-now.example.com/live
http://livebets.example.net/en/tips.html
https://mybet-bonus.example/fr/paris-sportifs
http://poker-stars-win.example.com/texas-holdem
https://www.pokerroom.example.org/tables/7
http://poker-win-cash.example.net/en/99
https://lotto-winner.example/claim-prize
http://win-money-fast.example.com/lottery
https://adult-videos.example.net/en/hot
http://www.adult-dating.example.com/singles/near-you
https://adult-cams.example.org/live/girls
http://xxx-tube.example/video/5531
https://free-xxx.example.net/hd/82
http://sexy-girls-chat.example.com/cam/12
https://www.sex-videos.example.org/amateur
http://hotporn.example.net/watch/771
https://porn-movies.example.com/top
http://nude-celebs.example/gallery/4
https://escort-service.example.com/city/night
http://cheap-viagra.example.com/buy-now
https://buy-pills-online.example.net/no-prescription
http://www.cheap-meds.example.org/pills/order
https://pillstore.example.com/en/cialis
http://discount-pharmacy-pills.example/shop
https://generic-pills.example.net/tablets/55
http://diet-pills-fast.example.com/lose-weight
https://weight-loss-miracle.example.org/slim
http://payday-loans-now.example.com/apply
https://fast-cash-loans.example.net/no-credit-check
http://easy-loan.example.org/instant-approval
https://crypto-doubler.example/invest-now
http://free-bitcoin-profit.example.com/join
https://get-rich-quick.example.net/secret
http://make-money-home.example.org/start-today
https://replica-watches.example.com/rolex-cheap
http://www.cheap-handbags-replica.example.net/sale
https://fake-designer.example.org/outlet/88
http://warez-download.example/full-crack
https://cracked-software.example.com/keygen
http://free-keygen.example.net/serial/123
https://torrent-movies-free.example.org/download/hd
http://click-here-free.example.com/offer
https://free-gift-cards.example.net/survey/win
http://win-free-phone.example.org/claim
https://best-seo-links.example/buy-backlinks
http://cheap-backlinks.example.com/order
https://hot-singles.example.net/meet-now
http://vip-escorts.example.org/en/42
https://free-slots-win.example.com/de/55.html
http://bets-and-odds.example.net/en/1204
https://megacasino.example.org/es/418
http://win-casino-cash.example.com/en/2044/
https://adult-zone.example.net/fr/17
http://cheap-tablets-rx.example.org/en/330.html
https://xxx-adult-x.example.com/en/9
https://ads.banner-network.example/click
http://adserver.example.com/track/pixel.gif
https://ad-tracking.example.net/redirect/81
http://track.clicks-ads.example.org/en/12
https://popup-ads.example.com/show/3
http://link-farm.example.org/directory/4
https://spam-links.example.net/en/88.html
http://seo-spam-pages.example.com/de/7
https://content-farm.example.net/articles/9911
""".split()

#: Pages that people read: news, reference works, schools, offices, shops and blogs.
ALLOWED = """
https://www.city-news.example/en/2024/local-election
http://daily-herald.example.com/world/article/5521
https://news.thewire.example.org/science/oceans
http://blog.gardening.example.net/roses/pruning.html
https://en.encyclopedia.example.org/wiki/History_of_glass
http://dictionary.example.com/en/word/lantern
https://www.university.example/departments/physics/people
http://library.townhall.example.org/catalogue/8841
https://school-district.example.net/calendar/2023
http://museum.example.org/exhibitions/bronze-age
https://www.health-ministry.example/vaccination/schedule
http://hospital.example.com/wards/visiting-hours
https://pharmacology-journal.example.org/issue/12/article/4
http://www.weather-service.example/forecast/coast
https://maps.example.com/route/north-station
http://recipes.grandmother.example.net/soup/lentil
https://cooking-at-home.example.com/en/bread/331
http://www.bookshop.example.org/novels/isbn/9781
https://docs.software.example.com/reference/strings.html
http://forum.linuxhelp.example.net/thread/4412
https://developer.example.org/guide/http/caching
http://www.football-club.example.com/en/fixtures
https://chess-federation.example.org/tournaments/2022
http://running-club.example.net/routes/12
https://travel-notes.example.com/de/alpen/wandern
http://www.hotel-seeblick.example/zimmer
https://railway-timetable.example.org/line/7
http://blog.astronomy.example.com/en/comets.html
https://photo-archive.example.net/1920/harbour/55
http://www.parliament.example/debates/2021/03
https://court-records.example.org/rulings/771
http://statistics-office.example.com/tables/population
https://radio.example.net/fr/emissions/4031
http://www.theatre-municipal.example.org/fr/programme
https://lemarche.example.com/fr/legumes/88
http://www.noticias-del-valle.example/es/cultura/671
https://biblioteca.example.org/es/libros/120
http://stadtwerke.example.net/de/wasser/tarife
https://verein-heimat.example.com/de/geschichte.html
http://m.knitting.example.org/patterns/scarf
https://birdwatching.example.net/en/species/heron
http://www.carpentry-tools.example.com/planes/4
https://insurance-guide.example.org/en/home/claims
http://bank.example.com/branches/main-street
https://open-data.example.net/datasets/412
http://poetry.example.org/en/sonnets/18
https://mathematics.example.com/proofs/primes
http://www.philosophy-review.example.net/volume/8
https://language-learning.example.org/grammar/verbs
http://kids-science.example.com/experiments/magnets
https://tionren.example.org/en/4021/
http://www.thermond.example.net/fr/553.html
https://m.estalin.example.com/de/1204
http://blog.orantish.example.org/en/77?utm_source=feed
https://hantering.example.net/es/8120#top
http://sharenth.example.com/en/311?page=2
https://www.tonabel.example.org/de/90/
http://m.riverand.example.net/en/6657.html
https://blog.thandor.example.com/fr/45
http://restonth.example.org/en/2983
https://www.nationly.example.net/es/72/
http://enthering.example.com/en/5008#top
https://m.whandest.example.org/fr/6110?page=2
http://blog.lyssond.example.net/en/819.html
""".split()
