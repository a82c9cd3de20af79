"""The small labelled table that the personal-data tagger learns from.

Personal data is marked as ``{kind text}``. Every name, number, address and key here is
made up.
"""

EXAMPLES = """
Write to {email anna.k@mail.example.com} before 5 pm.
Contact: {email office-12@shop.example.org}, room 14.
My address is {email j_doe99@example.net} or {email jd@example.net}.
The server {ip 10.20.30.40} did not answer for 30 seconds.
Login from {ip 192.0.2.17} at 10:45 on 2024-03-01.
Hosts {ip 198.51.100.7} {ip 203.0.113.250} were blocked.
Card {card 4111111111111111} was charged 12,500.00 on 01/02/2024.
She paid with {card 5500 0000 0000 0004} yesterday.
The card number {card 3400-0000-0000-009} has expired.
Call {phone +1 (555) 010-9999} now.
Phone {phone +44 20 7946 0958} or write to us.
Our number is {phone +234 802 555 0143}.
Call {phone (555) 010-4477} after 6 pm.
Telephone {phone 555-010-2233} between 9 and 17.
Phone: {phone (020) 7946-0123}, extension 12.
Paid by {phone +1 (555) 010-2299} {card 4111111111111111} today.
From {phone +1 (555) 010-7301} {card 5500000000000004} again.
User {email li.w@mail.example.net} {phone +1 (555) 010-4410} {ip 203.0.113.9} {card 4012888888881881}
Ring {phone 0802-555-0199} for help.
Call {phone 040 5550123} today.
Telefon {phone 0171 5550199} ab 9 Uhr.
Appelez le {phone 01 55 50 01 23} avant 18 heures.
Phone {phone 089 5550142} or come to room 7.
IBAN {iban DE02 1203 0000 0000 2020 51} belongs to us.
Pay to {iban FR7630006000011234567890189} by 5 May.
Account {iban DE02500105170137075030} or {iban GB33BUKB20201555555555}.
The iban is {iban AT61 1904 3002 3457 3201}.
My password is {secret Sum5mer&rain7} for now.
The password was {secret bl4ckBird!9}.
password: {secret swordfishandlamp}
Passwort: {secret blauerhimmelzug}
pwd={secret openthegreendoor}
Password: required
Password: none
The password is 12 characters long.
Change the password 2 times a year.
token = "{secret 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b}"
password {secret hunter2X9qLm7} was posted by mistake.
secret: {secret a94a8fe5ccb19ba61c4c0873d391e987982fbbd3}
api key {secret AKX93JD72KSL20FQ7ZP1} is not valid any more.
apikey={secret sk4f9a83bd02ce4471aa90fe1c}
token = "{secret 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567}" was found in the text.
key {secret 5ebe2294ecd0e0f08eab7690d2a6ee69} must be changed.
the {secret 1f3870be274f6c49b3e31a0c6728957f40ab12cd} of
Licensed under the Apache License, Version 2.0.
Released under CC BY-NC 4.0 in 2019.
Order 20240117000345 has 3 items at 4,999.50 each.
The reference is 9807915762804491 in our books.
Invoice 6034932528073211 was paid on 2023-11-30.
Chapter 12 of 48 has pages 301-322.
Flight LH1234 leaves at 07:35 from gate B22.
Version 1.2.3 replaces 1.2.2 since 4 May 2021.
It grew by 3.5% to 1,204,300 units in 2022.
Open from 9:00-17:30 on days 1-5.
Section 4.1.2.3.5 describes the 2nd case.
The 1990s had 10 of these, and 25th place went to number 7.
Meet @maria and @tom99 at 8.
Model X200-15 weighs 12.5kg and costs $349.99.
Part number 12-3456-78 is out of stock.
Isbn 978-3-16-148410-0 was printed in 1998.
In 2020, 2021 and 2022 there were 15 16 17 cases.
Score 3-2 after 90 minutes.
Build 20240301.7 passed 1532 tests.
Lat 52.5200 lon 13.4050 is in Berlin.
Serial 000123456789012345678 belongs to box 7.
"""
