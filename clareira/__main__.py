from clareira.cli import main

main()
