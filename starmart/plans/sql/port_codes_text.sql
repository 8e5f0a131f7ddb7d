SELECT port_code, port_name FROM port_codes
