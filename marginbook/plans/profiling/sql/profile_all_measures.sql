SELECT * FROM detail_profile WHERE period = 202608
