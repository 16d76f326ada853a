SELECT id, fl_date, mkt_unique_carrier, branded_code_share, mkt_carrier, mkt_carrier_fl_num, op_unique_carrier, tail_num, op_carrier_fl_num, origin_airport_id, origin, origin_city_name, dest_airport_id, dest, dest_city_name, crs_dep_time, crs_arr_time, crs_elapsed_time, distance, dep_time, dep_delay, taxi_out, wheels_off, wheels_on, taxi_in, arr_time, arr_delay, cancelled, diverted, dup, actual_elapsed_time, air_time, flights,
  fl_date_crs_dep_time, fl_date_crs_arr_time
FROM cleaned WHERE arr_delay > 0
