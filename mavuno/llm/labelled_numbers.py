"""A small labelled table: lines in which personal numbers are marked by kind, as ``[kind|number]``.

All lines and numbers are made up. They show the forms in which telephone,
account and identity numbers are written, and what other numbers look like.
"""

EXAMPLES = """
Call me on [local_phone|0712 345 678] after six.
Ring [local_phone|(020) 7946 0018] and ask for the night desk.
Phone: [local_phone|555-014-2277]
Tel. [local_phone|030 901820 44]
You can text [local_phone|0733-555-019] at any time.
Fax [local_phone|(415) 555-0132], mornings only.
Mobile [local_phone|07700 900 461]
My number is [local_phone|555 867 5309] until Friday.
Telefon [local_phone|0171 2345678]
Reservas: [local_phone|91 555 01 88]
Appelez le [local_phone|01 42 55 01 77] avant midi.
Joignable au [local_phone|06.39.98.12.34] le soir.
Contact [local_phone|0800 183 0765] for help.
Home [local_phone|212.555.0147]
Call [local_phone|0722000555] now
or dial [local_phone|800-555-0199]
Llame al [local_phone|612 34 56 78] por la tarde.
Rufen Sie [local_phone|089 1234 5678] an.
IBAN [account|DE89 3704 0044 0532 0130 00]
Pay into [account|GB29NWBK60161331926819] by Monday.
IBAN: [account|FR76 3000 6000 0112 3456 7890 189]
Konto [account|DE44500105175407324931]
account [account|ES91 2100 0418 4502 0005 1332]
Send it to [account|NL91ABNA0417164300] please.
Cuenta [account|ES7921000813610123456789]
transfer to [account|BE71 0961 2345 6769] today
Her number is [identity|123-45-6789] on the form.
SSN [identity|078-05-1120]
Social security: [identity|219-09-9999]
ID [identity|457-55-5462], checked twice.
His file [identity|321-54-9876] was found.
Insured as [identity|QQ123456C] since spring.
NI number [identity|AB987654D]
The order of 48213 boxes left in 3 lorries.
It was 2019 and then 2020 before they met.
Figures for 2018 2019 2020 2021 2022 are below.
Between 1914 and 1918 the mill stood still.
The price rose from 12.50 to 13.75 within 6 weeks.
They sold 1,234,567 units for $3,400,000 in total.
On 12/05/2021 at 14:30 the train stopped.
On 2021-05-12 the second one did too.
Version 2.10.4 replaces 2.9.11 and 2.9.10.
See pages 112-115 and 230-241 of volume 7.
Room 101, floor 3, building 12.
| 120 | 130 | 140 | 150 |
12 14 16 18 20 22 24 26
1 2 3 4 5 6 7 8 9 10 11 12
0.12 0.15 0.18 0.22 0.31
A share of 45% against 52.3% last year.
Scores: 3-1, 2-2, 0-4.
Add 250 g of flour, 2 eggs and 100 ml of milk.
Chapter 4 starts on page 96.
1999
Section 12.4.1 applies.
The 1st and 22nd of each month.
Windows of 1920x1080 and 1280x720 pixels.
ISBN 978-3-16-148410-0 is out of print.
Invoice 20231145 was paid.
Ticket 1000045 is closed.
The city has 3 500 000 people and 12 bridges.
From 1 000 to 25 000 visitors a day.
Step 3 of 10 took 45 min 12 s.
A4, B12 and C3PO stood there.
1234567890123456
The key 9f86d081884c7d659a2feaa0c55ad015 is old.
KEY = "7C21F0AA94B35E6D08C1B2F3A4958677E0D1C2B3"
Codes 5550123412341234 8881234512345123 are void.
id=48151623 size=4096 count=16
abc123 def456 x2 y3
At 51.5074, -0.1278 lies the centre.
10:15 11:45 13:15 14:45
192.168.0.1 answered in 12 ms.
Lot 7 went for 12 500 and lot 8 for 900.
In 1066, 1215 and 1689 things changed.
Nr. 17, 3. Stock, 10115 Berlin
Win 5000 now! Only 24 hours left!
3 for 2 until 30 June
Take exit 14 off the M25 after 2 miles.
""".strip().splitlines()
