"""Seven small raw CSV files of synthetic data, each containing one duplicate row."""

from __future__ import annotations

from pathlib import Path

FILES = {
    "dim_malls": """\
id,country,mall_name,opening_hour,closing_hour
7,France,Côté Nord,10:00,20:00
8,Spain,,09:30,22:00
9,Sweden,NA,10:00,19:00
15,France,Rive Sud,10:00,20:00
15,France,Rive Sud,10:00,20:00
""",
    "dim_blocks": """\
mall,block,type,store,name,retailer,bl1,bl2,bl3,gla,size
7,1,CELL,101,"Café ""Léo"", bar",1,Food,Cafe,Coffee,100,SMALL
7,1,CELL,101,"Café ""Léo"", bar",1,Food,Cafe,Coffee,100.0,SMALL
7,2,CELL,102,Grand Mode,2,Fashion,Apparel,Women,1500,LARGE
7,3,STORAGE,102,"Grand Mode
upper level",2,Fashion,Apparel,Women,200,SMALL
7,4,CELL,,,,,,,200,SMALL
7,5,CELL,103,Petit Pas,3,Fashion,Shoes,Kids,500,MEDIUM
8,6,CELL,201,,2,Fashion,Apparel,Women,400,MEDIUM
8,7,CELL,202,,2,Fashion,Apparel,Men,N/A,
9,8,CELL,,,,,,,NaN
,9,CELL,901,,9,Food,Cafe,Tea,50,SMALL
""",
    "fact_malls": """\
date,mall_id,people_in,average_dwell_time,dwell_time_sample,median_dwell_time
02/02/2024,7,300.0,60,30,55
31/01/2024,7,100,40,10,35
1/2/2024,7,200,50,,45
31/01/2024,8,50,30,5,25
31/01/2024,8,50,30,5,25
01/02/2024,8,NA,20,15,15
02/02/2024,99,10,,0,
""",
    "fact_stores": """\
date,mall,block,store,retailer,in,flow,mean,median,shopping,visited
31/01/2024,7,1,101,1,10,100,5,4,40,2
31/01/2024,7,1,101,1,10,100,5,4,40,2
31/01/2024,7,2,102,2,60,200,20,18,55,3
31/01/2024,7,3,102,2,20,200,10,9,50,3
01/02/2024,7,5,103,3,0,0,,,,
31/01/2024,8,6,201,2,5,50,8,7,30,1.5
""",
    "fact_sri_scores": "store_code,sri_score\n101,80\n102,40\n102,40\n201,NA\n999,10\n",
    "store_financials": """\
codestr,cur_code,sales_r12m,total_costs_r12m
101,EUR,50000,5000
102,EUR,340000,68000
102,EUR,340000,68000
103,EUR,0,1000
201,SEK,,2000
""",
    "cross_visits": "a,b,visits\r\n101,102,30\r\n101,102,30\r\n102,103,10\r\n\r\n202,201,4\r\n",
}


def write_raw_file(folder: Path, table: str, text: str) -> Path:
    """Write one raw file as Latin-1."""
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"{table}_v1.csv"
    path.write_bytes(text.encode("latin-1"))
    return path


def write_all_raw_files(folder: Path) -> str:
    """Write all seven files and return the raw folder."""
    for table, text in FILES.items():
        write_raw_file(folder, table, text)
    return str(folder)
