"""Gazetteers of positive and negative cues for person names. The tagger learns each list's weight."""

# Common given names in English, German, French, Spanish, Portuguese and some other languages.
GIVEN_NAMES = """
    Ahmed Aisha Alexander Alice Amanda Amy Andrea Andreas Andrew Anna Anne Anthony Antonio Barbara
    Brian Bruno Camille Carlos Carmen Carol Catherine Charles Chen Chloe Christopher Claire Claudia
    Daniel David Diego Dmitri Edward Elena Elizabeth Emily Emma Eric Fatima Fernando Francisco Frank
    François Gabriel George Giulia Hannah Hans Helen Henry Hiroshi Isabel Ivan Jack Jacques James
    Jane Javier Jean Jennifer Jessica John Jorge Joseph José João Juan Julia Jürgen Karen Karl Kevin
    Klaus Laura Linda Lisa Lucas Luis Manuel Marco Margaret Maria Marie Martin Mary María Matthew
    Michael Michelle Miguel Mohammed Monika Nancy Natalia Nicolas Olga Oliver Olivia Omar Pablo
    Patricia Paul Pedro Peter Philippe Pierre Priya Rachel Rahul Rebecca Richard Robert Rosa Sabine
    Samuel Sandra Sarah Sofia Sophie Stefan Steven Susan Thomas Ursula Victoria Wei William Wolfgang
    Yuki
""".split()

# Roles and departments, which appear in salutations and bylines just like person names.
ROLES = """
    Accounting Admin Administrator All Anonymous Applicant Billing Client Colleague Colleagues
    Committee Customer Customers Editor Editors Engineering Everyone Friend Friends Guest Helpdesk
    Legal Madam Management Manager Marketing Member Members Office Parents Reader Readers Reception
    Resident Sales Security Service Sir Sirs Staff Student Students Subscriber Support Team Unknown
    User Users Visitor Webmaster
""".split()

# Words that end the name of a place, an organisation or a document.
INSTITUTIONS = """
    Agency Agreement Airport Avenue Award Bank Bridge Center Centre Church Club College Company Corp
    Corporation Foundation GmbH Group Hall Hospital Hotel Inc Institute Library Licence License LLC
    Ltd Museum Park Policy Press Prize Road School Square Stadium Station Street University
""".split()

# Honorifics.
TITLES = "Dr Frau Herr Madame Miss Monsieur Mr Mrs Ms Mx Prof Professor Señor Señora Sr Sra".split()
