SELECT id, fl_date, mkt_unique_carrier, branded_code_share, mkt_carrier, mkt_carrier_fl_num, op_unique_carrier, tail_num, op_carrier_fl_num, origin_airport_id, origin, origin_city_name, dest_airport_id, dest, dest_city_name, crs_dep_time, crs_arr_time, crs_elapsed_time, distance, dep_time, dep_delay, taxi_out, wheels_off, wheels_on, taxi_in, arr_time, arr_delay, cancelled, cancellation_code, diverted, dup, actual_elapsed_time, air_time, flights,
  carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay, first_dep_time,
  total_add_gtime, longest_add_gtime, no_name, fl_date_crs_dep_time, fl_date_crs_arr_time
FROM curated
