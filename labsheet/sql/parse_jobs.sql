SELECT source_file, sheet_row, name, code, print_date, responsible_person, design, poli_path, resin_id,
  substrate_id, spacer, zmin, zmax, max_z_height, xmin, xmax, max_x_height, ymin, ymax, max_y_height, lense, r,
  max_power, infinite_fov, tilt_alpha, tilt_beta, tilt_compensation
FROM jobs
