-- The advice and border for an outdoor place in the rain, and for every other case.
SELECT * FROM (VALUES
    (true, 'Strategi : Cuaca hujan. Bawa payung atau cari opsi indoor.', '#9d174d'),
    (false, 'Strategi : Cuaca mendukung. Segera meluncur!', '#f9a8d4')
) AS listed(gets_wet, pesan_strategi, warna_border)
