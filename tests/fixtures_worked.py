"""A small worked example of the reconciliation, with every rule exercised.

All codes, retailers and amounts are made up for the tests.
"""

TERRITORY = """
code,head,asmname,parentcode
C1,North,ASM-A,P1
C2,North,ASM-B,P1
C3,South,ASM-C,P2
C4,South,ASM-D,P2
C5,,ASM-E,P3
C6,South,,P2
C7,West,ASM-F,P4
"""

ORDERS = """
RequestNo,code,Retailer,Status,PGType,Amount,AddedDate,note
R01,C1,M1,captured,PG-2,100.00,,null date is skipped
R02,C1,M1,CAPTURED,PG-2,50.50,2024-03-05 10:00:00,status case ignored; first valid date
R03,C1,M2,Captured,PG-2,abc,2024-03-04 09:00:00,worth 0 but still an outlet
R04,C2,M1,captured,PG-2,200.00,2024-03-06 09:00:00,M1 under a second ASM
R05,C2,,captured,PG-2,25.00,not a date,money without an outlet
R06,C1,M3,failed,PG-2,999.00,,wrong status
R07,C1,M3,captured,pg-2,999.00,,gateway case matters
R08,C9,M4,captured,PG-2,70.00,,unmapped order money is dropped
R09,C3,M5,,PG-5,300.00,,lookup only
R10,C4,M6,captured,PG-2,-40.00,,ASM-D is removed
R11,C5,M7,created,PG-5,11.00,,lookup only
R12,C6,M8,captured,PG-2,60.00,,head without ASM vanishes
"""

PAYMENTS = """
Order Id,Status,Total Amount,PGType,note
R01,Accepted,10.00,PG-5,M1 in both channels
R06,ACCEPTED,20.00,PG-5,a failed order still matches
R09,accepted,300.00,PG-5,ASM with payments only
R09,Rejected,999.00,PG-5,wrong status
R09,,999.00,PG-5,null status
R04,Accepted,5.00,PG-2,other gateway
R99,Accepted,7.00,PG-5,unmatched: no order
R08,Accepted,8.00,PG-5,unmatched: code not mapped
R11,Accepted,9.00,PG-5,unmatched: no head
R12,Accepted,13.00,PG-5,vanishes and is not unmatched
"""

EXPECTED_REPORT = [
    (1, "detail", "North", "ASM-A", "150.50", 2, "30.00", 2, "180.50", 3),
    (2, "detail", "North", "ASM-B", "225.00", 1, "0.00", 0, "225.00", 1),
    (3, "subtotal", "North Total", "", "375.50", 3, "30.00", 2, "405.50", 4),
    (4, "detail", "South", "ASM-C", "0.00", 0, "300.00", 1, "300.00", 1),
    (5, "subtotal", "South Total", "", "0.00", 0, "300.00", 1, "300.00", 1),
    (6, "grand_total", "Grand Total", "", "375.50", 3, "354.00", 3, "729.50", 5),
]
