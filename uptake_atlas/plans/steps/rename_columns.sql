SELECT area_code AS la_code, area_name AS la_name FROM boundary_features WHERE layer = 'la'
