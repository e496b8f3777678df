"""A small hand-worked study written as CSV text; every row is made up for the tests.

Patients 1..4 (ages 18, 17, 65, 70); patient 5 has no row. Every admission runs from
2180-01-01 00:00 to 2180-01-04 12:00. Stays 100, 300, 301 and 400 are eligible; 200 (age 17),
310 (no case), 401 (exactly one day), 410 (no discharge location) and 500 (no patient) are not.
"""

from __future__ import annotations

import os

from cohortforge.sources.csv import read_csv_table
from cohortforge.sources.tables import SCHEMAS

ADM = "2180-01-01 00:00:00"
DIS = "2180-01-04 12:00:00"

FILES = {
    "patients": [
        "subject_id,gender,anchor_age,anchor_year,anchor_year_group,dod",
        "1,F,18,2180,2017 - 2019,", "2,M,17,2180,2017 - 2019,", "3,F,65,2180,2017 - 2019,", "4,M,70,2180,2017 - 2019,",
    ],
    "admissions": ["subject_id,hadm_id,admittime,dischtime,deathtime,admission_type,admission_location,"
                   "discharge_location,insurance,language,marital_status,race,hospital_expire_flag"] + [
        f"{s},{h},{ADM},{DIS},,URGENT,ER,{'' if h == 41 else 'HOME'},{'' if h == 40 else 'Medicare'},"
        f"{'EN' if h == 10 else ''},SINGLE,WHITE,{1 if h == 30 else 0}"
        for s, h in [(1, 10), (2, 20), (3, 30), (3, 31), (4, 40), (4, 41), (5, 50)]
    ],
    "icustays": ["subject_id,hadm_id,stay_id,first_careunit,last_careunit,intime,outtime,los"] + [
        f"{s},{h},{st},MICU,MICU,{t},2180-01-04 06:00:00,{los}"
        for s, h, st, t, los in [
            (1, 10, 100, "2180-01-01 06:00:00", 2.0), (2, 20, 200, "2180-01-01 06:00:00", 2.0),
            (3, 30, 300, "2180-01-01 06:00:00", 1.5), (3, 30, 301, "2180-01-01 18:00:00", 1.25),
            (3, 31, 310, "2180-01-01 06:00:00", 2.0), (4, 40, 400, "2180-01-01 06:00:00", 3.0),
            (4, 40, 401, "2180-01-03 06:00:00", 1.0), (4, 41, 410, "2180-01-01 06:00:00", 2.0),
            (5, 50, 500, "2180-01-01 06:00:00", 2.0),
        ]
    ],
    "diagnoses_icd": ["subject_id,hadm_id,seq_num,icd_code,icd_version"] + [
        f"{s},{h},1,{c},{v}" for s, h, c, v in [
            (1, 10, "0389", 9), (2, 20, "0389", 9), (3, 30, "a41.9", 10), (3, 31, "R6510", 10),
            (4, 40, "O85", 10), (4, 41, "R6521", 10), (5, 50, "0389", 9),
        ]
    ],
    "d_icd_diagnoses": [
        "icd_code,icd_version,long_title", "0389,9,Unspecified septicemia", "R6521,10,Severe sepsis with septic shock",
        "O85,10,Puerperal sepsis", "R6510,10,SIRS of non-infectious origin", "4019,9,Essential hypertension",
    ],
    "d_items": [
        "itemid,label,param_type", "1,Heart Rate,Numeric", "2,HR,Numeric", "3,Temperature Celsius,Numeric",
        "4,Glucose,Numeric with tag", "5,Temperature Site,Text", "6,Daily Weight,Numeric", "7,Foley,Numeric",
        "8,Void,Numeric", "9,SOFA Score,Numeric",
    ],
    "d_labitems": [
        "itemid,label", "101,Lactate", "102,Lactate Dehydrogenase", "103,Creatinine", "104,Glucose",
        "105,Platelet Count", "106,Albumin",
    ],
    "chartevents": ["stay_id,charttime,itemid,valuenum"] + [
        "100,2180-01-01 05:59:59,1,999", "100,2180-01-01 06:00:00,1,80", "100,2180-01-02 06:00:00,2,100",
        "100,2180-01-02 06:00:01,1,999", "300,2180-01-01 08:00:00,1,70", "300,2180-01-01 09:00:00,1,___",
        "300,junk,1,999", "400,2180-01-01 08:00:00,1,60", "200,2180-01-01 08:00:00,1,999",
        "100,2180-01-01 08:00:00,4,110", "300,2180-01-01 08:00:00,4,130", "100,2180-01-01 08:00:00,9,7",
        "100,2180-01-01 08:00:00,5,1",
    ],
    "outputevents": ["stay_id,charttime,itemid,value"] + [
        "100,2180-01-01 08:00:00,7,100", "100,2180-01-01 09:00:00,8,300", "300,2180-01-01 08:00:00,7,51",
    ],
    "labevents": ["hadm_id,charttime,itemid,valuenum"] + [
        "30,2180-01-01 20:00:00,101,2", "30,2180-01-02 12:00:00,101,4", "40,2180-01-01 08:00:00,104,500",
        ",2180-01-01 08:00:00,101,77",
    ],
}


def write_study(folder: str, changes: dict[str, list[str]] | None = None) -> str:
    files = {**FILES, **(changes or {})}
    for name, lines in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w") as f:
            f.write("\n".join(lines) + "\n")
    return folder


def load_study(spark, folder: str):
    return {n: read_csv_table(spark, os.path.join(folder, f"{n}.csv"), SCHEMAS[n]) for n in FILES}
