"""A thirteen-row action log small enough to check every report by hand.

All users, cities and actions here are made up for the tests.

Users as (id, age): (1, 20), (2, 50), (3, 51).  Cities: Alder, Birch and
Cedar in North, Dune in South.  Row comments give what each row exercises.
"""

from shoplens import schemas

USERS = [
    (1, "u1", "User One", 20, "engineer", "F"),
    (2, "u2", "User Two", 50, "student", "M"),
    (3, "u3", "User Three", 51, "teacher", "F"),
]

CITIES = [(1, "Alder", "North"), (2, "Birch", "North"), (3, "Cedar", "North"), (4, "Dune", "South")]

# (session, user, action_time, page, click category, click product, order categories, pay categories, city)
_ROWS = [
    ("s1", 1, "2019-03-20 10:00:00", 1, -1, -1, None, None, 1),     # search; lower bounds
    ("s1", 1, "2019-03-20 10:00:01", 2, 1, 10, None, None, 1),
    ("s1", 1, "2019-03-20 10:00:02", 3, 1, 10, None, None, 1),
    ("s1", 1, "2019-03-20 10:00:03", 9, -1, -1, "1,2", None, 1),    # two-category order
    ("s1", 1, "2019-03-20 10:00:04", 1, -1, -1, None, "2", 1),      # a last action is still a visit
    ("s2", 2, "2019-03-24 11:00:00", 1, 1, 10, None, None, 2),      # upper bounds
    ("s2", 2, "2019-03-24 11:00:01", 9, 2, 11, None, None, 2),      # detour between pages 1 and 2
    ("s2", 2, "2019-03-24 11:00:02", 2, 3, 12, None, None, 3),
    ("s2", 2, "2019-03-24 11:00:02", 3, -1, -1, "3,4", None, 3),    # same second; category 4 never clicked
    ("s3", 3, "2019-03-21 12:00:00", 1, 1, 10, None, None, 3),      # outside the age range
    ("s4", 9, "2019-03-21 13:00:00", 1, 2, 13, None, None, 1),      # unknown user
    ("s5", 1, "2019-03-25 09:00:00", 1, 2, 11, None, None, 4),      # outside the date range
    ("s5", 1, "2019-03-25 09:00:01", 2, 2, 11, None, None, 99),     # unknown city
]


def action_rows():
    out = []
    for session, user, time, page, ccat, cprod, ocats, pcats, city in _ROWS:
        keyword = "kw" if ccat == -1 and ocats is None and pcats is None else None
        out.append((time[:10], user, session, page, time, keyword, ccat, cprod,
                    ocats, ocats and "100", pcats, pcats and "100", city))
    return out


def frames(spark):
    actions = spark.createDataFrame(action_rows(), schemas.USER_VISIT_ACTION)
    users = spark.createDataFrame(USERS, schemas.USER_INFO)
    cities = spark.createDataFrame(CITIES, schemas.CITY_INFO)
    return actions, users, cities
