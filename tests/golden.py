"""Two small hand-worked feeds and the station × route rows they must give on 2026-06-01.

Feed 2 reuses feed 1's ids, orders its columns differently, and has no agency
or weekly calendar.  All names, ids and times are made up for the tests.
"""

FEED_1 = {
    "agency.txt": """agency_id,agency_name,agency_lang
A1,Réseau Un,fr-FR
""",
    "calendar.txt": """service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date
WK,1,1,1,1,1,0,0,20260101,20261231
WE,0,0,0,0,0,1,1,20260101,20261231
OFF,1,1,1,1,1,0,0,20260101,20261231
""",
    "calendar_dates.txt": """service_id,date,exception_type
XTRA,20260601,1
OFF,20260601,2
WK,20270101,2
""",
    "stops.txt": """stop_id,stop_name,stop_lat,stop_lon,parent_station
Area:10,GARE DE SAINT-DENIS,48.9351,2.3451,
Q1,Quai 1,48.9352,2.3452,Area:10
Q2,Quai 2,48.9353,2.3453,Area:10
M,avenue de l'église,48.9000,2.3000,
X,Orphelin,48.8,2.2,GONE
Z,Sans Position,,,
""",
    "routes.txt": """route_id,agency_id,route_short_name,route_long_name,route_type
L:T,A1,A,tram nord,0
L:B,A1,A,bus nord,3
L:D,A1,,navette,715
L:P,A1,7,ligne sept,3
""",
    "trips.txt": """route_id,service_id,trip_id
L:T,WK,t1
L:T,XTRA,t2
L:T,WK,t3
L:T,OFF,t4
L:T,WE,t5
L:B,WK,b1
L:D,WK,d1
L:P,WK,p1
""",
    "stop_times.txt": """trip_id,arrival_time,stop_id,stop_sequence,pickup_type,drop_off_type
t1,07:00:00,Q1,1,,
t1,07:00:00,Q1,1,,
t1,07:10:00,M,2,0,0
t2,08:59:59,Q1,1,0,1
t2,09:00:00,M,2,0,0
t3,7:30:00,Q2,1,0,0
t3,31:00:00,M,2,0,0
t4,07:15:00,Q1,1,0,0
t5,07:20:00,Q1,1,0,0
b1,07:05:00,M,1,0,0
d1,07:45:00,M,1,2,2
p1,08:00:00,M,1,0,2
p1,08:05:00,X,2,0,0
p1,08:10:00,Z,3,0,0
""",
}

FEED_2 = {
    "calendar_dates.txt": """service_id,date,exception_type
WK,20260601,1
""",
    "stops.txt": """stop_lon,stop_lat,stop_name,stop_id
2.3002,48.9002,Av. Eglise,M
""",
    "routes.txt": """route_id,route_short_name,route_type
L:T,A,900
""",
    "trips.txt": """route_id,service_id,trip_id
L:T,WK,t1
L:T,WK,t2
""",
    "stop_times.txt": """trip_id,stop_id,stop_sequence,arrival_time
t1,M,1,07:00:00
t2,M,1,08:00:00
""",
}

GOLDEN = {"1": FEED_1, "2": FEED_2}

# (stop_id, route_id, stop_name_red, route_short_name, route_type, freq_ppm_max, ligne_ad, ligne_ad_partiel)
EXPECTED_ROWS = {
    ("1_Area:10", "1_L:T", "gare st denis", "A", "tramway", 2, False, False),
    ("1_M", "1_L:D", "av eglise", "navette", "bus TAD", 0, True, False),
    ("1_M", "1_L:P", "av eglise", "7", "bus", 1, False, True),
    ("2_M", "2_L:T", "av eglise", "A", "tramway", 2, False, False),
}
