-- uses: typed
SELECT driver_id FROM typed_rides EXCEPT SELECT driver_id FROM typed_drivers
