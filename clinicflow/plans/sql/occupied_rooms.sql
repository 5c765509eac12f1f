SELECT id_habitacion, numero FROM habitacion WHERE NOT disponible
